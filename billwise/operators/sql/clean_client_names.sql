-- Every distinct raw client or payer name: valid two-word name, and its title-cased form.
WITH raw AS (
    SELECT client_name AS raw FROM client_feed_a WHERE client_name IS NOT NULL
    UNION SELECT label FROM client_feed_b WHERE label IS NOT NULL
    UNION SELECT shown_as FROM client_feed_c WHERE shown_as IS NOT NULL
    UNION SELECT payer FROM invoice_feed_b WHERE payer IS NOT NULL
), cleaned AS (
    SELECT raw, trim(raw, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS v FROM raw
), judged AS (
    SELECT raw, v, coalesce(regexp_full_match(v, '[A-Za-z''-]+ [A-Za-z''-]+'), false) AS valid FROM cleaned
)
SELECT raw, valid,
       CASE WHEN valid THEN regexp_replace(array_to_string(list_transform(
                regexp_extract_all(lower(v), '[a-z]+[^a-z]?|[^a-z]'),
                lambda piece: upper(piece[1]) || piece[2:]), ''), '[^A-Za-z ]', '', 'g') END AS cleaned
FROM judged
