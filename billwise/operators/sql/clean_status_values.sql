-- Every distinct raw status or active flag mapped to ACTIVE, INACTIVE or null.
WITH raw AS (
    SELECT status AS raw FROM client_feed_a WHERE status IS NOT NULL
    UNION SELECT flag FROM client_feed_c WHERE flag IS NOT NULL
), cleaned AS (
    -- Trim ASCII and Unicode whitespace.
    SELECT raw, lower(trim(raw, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS v FROM raw
)
SELECT raw, CASE WHEN v IN ('active', 'y') THEN 'ACTIVE'
                 WHEN v IN ('inactive', 'n') THEN 'INACTIVE' END AS status
FROM cleaned
