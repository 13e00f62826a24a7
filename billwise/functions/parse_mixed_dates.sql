-- Every distinct raw date text of the feeds parsed to a calendar date. The layout is
-- recognised first; year, month, day (and time and offset for ISO values) are read from the
-- digits; impossible dates give null.
WITH raw AS (
    SELECT opened AS raw FROM client_feed_a WHERE opened IS NOT NULL
    UNION SELECT since FROM client_feed_b WHERE since IS NOT NULL
    UNION SELECT joined FROM client_feed_c WHERE joined IS NOT NULL
    UNION SELECT billed FROM invoice_feed_a WHERE billed IS NOT NULL
    UNION SELECT issued FROM invoice_feed_b WHERE issued IS NOT NULL
), cleaned AS (
    SELECT raw, trim(raw, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS v FROM raw
), shaped AS (
    SELECT raw, v,
        CASE
            WHEN regexp_full_match(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?') THEN 'iso'
            WHEN regexp_full_match(v, '\d{1,2}/\d{1,2}/\d{4}') THEN 'mdy4'
            WHEN regexp_full_match(v, '\d{1,2}/\d{1,2}/\d{2}') THEN 'mdy2'
            WHEN regexp_full_match(v, '\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN 'ymdt'
            WHEN regexp_full_match(v, '\d{4}/\d{1,2}/\d{1,2}') THEN 'ymd'
            WHEN regexp_full_match(lower(v), '\d{1,2}-(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-\d{4}') THEN 'dmon4'
            WHEN regexp_full_match(lower(v), '\d{1,2}-(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-\d{2}') THEN 'dmon2'
            WHEN regexp_full_match(lower(v), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) \d{1,2}, \d{4}') THEN 'mond4'
            WHEN regexp_full_match(v, '\d{1,2}-\d{1,2}-\d{4}') THEN 'dmy4'
        END AS layout,
        list_transform(regexp_extract_all(v, '\d+'), lambda x: CAST(x AS BIGINT)) AS n,
        list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                      regexp_extract(lower(v), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)')) AS mon
    FROM cleaned
), parts AS (
    SELECT raw, layout,
        CASE layout WHEN 'iso' THEN CAST(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 1) AS BIGINT)
                    WHEN 'mdy4' THEN n[3] WHEN 'mdy2' THEN n[3] + CASE WHEN n[3] >= 69 THEN 1900 ELSE 2000 END
                    WHEN 'ymdt' THEN n[1] WHEN 'ymd' THEN n[1]
                    WHEN 'dmon4' THEN n[2] WHEN 'dmon2' THEN n[2] + CASE WHEN n[2] >= 69 THEN 1900 ELSE 2000 END
                    WHEN 'mond4' THEN n[2] WHEN 'dmy4' THEN n[3] END AS y,
        CASE layout WHEN 'iso' THEN CAST(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 2) AS BIGINT)
                    WHEN 'mdy4' THEN n[1] WHEN 'mdy2' THEN n[1] WHEN 'ymdt' THEN n[2] WHEN 'ymd' THEN n[2]
                    WHEN 'dmon4' THEN mon WHEN 'dmon2' THEN mon WHEN 'mond4' THEN mon
                    WHEN 'dmy4' THEN n[2] END AS m,
        CASE layout WHEN 'iso' THEN CAST(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 3) AS BIGINT)
                    WHEN 'mdy4' THEN n[2] WHEN 'mdy2' THEN n[2] WHEN 'ymdt' THEN n[3] WHEN 'ymd' THEN n[3]
                    WHEN 'dmon4' THEN n[1] WHEN 'dmon2' THEN n[1] WHEN 'mond4' THEN n[1]
                    WHEN 'dmy4' THEN n[1] END AS d,
        CASE layout WHEN 'iso' THEN TRY_CAST(NULLIF(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 4), '') AS BIGINT)
                    WHEN 'ymdt' THEN n[4] END AS hh,
        CASE layout WHEN 'iso' THEN TRY_CAST(NULLIF(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 5), '') AS BIGINT)
                    WHEN 'ymdt' THEN n[5] END AS mi,
        CASE layout WHEN 'iso' THEN TRY_CAST(NULLIF(regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 6), '') AS BIGINT)
                    WHEN 'ymdt' THEN n[6] END AS ss,
        CASE layout WHEN 'iso' THEN regexp_extract(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?', 7) ELSE '' END AS off
    FROM shaped
), dated AS (
    SELECT raw, hh, mi, ss, off,
        CASE WHEN y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1
             THEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS local_date,
        coalesce(hh <= 23 AND mi <= 59 AND coalesce(ss <= 59, true), hh IS NULL) AS time_ok,
        CASE WHEN off IN ('', 'Z') THEN 0
             ELSE (CASE WHEN off[1] = '-' THEN -1 ELSE 1 END)
                  * (CAST(off[2:3] AS BIGINT) * 60 + CAST(off[5:6] AS BIGINT)) END AS off_minutes
    FROM parts
)
SELECT raw,
       CASE WHEN NOT time_ok THEN NULL
            WHEN off = '' THEN local_date
            ELSE CAST(local_date + CAST(floor((hh * 60 + mi - off_minutes) / 1440.0) AS INTEGER) AS DATE)
       END AS parsed
FROM dated
