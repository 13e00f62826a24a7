-- Every distinct raw money text of the invoice feeds as a two-decimal amount, rounded half
-- away from zero; null unless it is a plain signed decimal with at most 16 integer digits.
WITH raw AS (
    SELECT subtotal AS raw FROM invoice_feed_a WHERE subtotal IS NOT NULL
    UNION SELECT tax FROM invoice_feed_a WHERE tax IS NOT NULL
    UNION SELECT total FROM invoice_feed_a WHERE total IS NOT NULL
    UNION SELECT total FROM invoice_feed_b WHERE total IS NOT NULL
), cleaned AS (
    SELECT raw, trim(raw, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS v FROM raw
)
SELECT raw,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')
             AND length(regexp_extract(v, '[0-9]+')) <= 16
            THEN round(CAST(v AS DECIMAL(38, 18)), 2)::DECIMAL(18, 2) END AS amount
FROM cleaned
