WITH v AS (SELECT name, address, CASE WHEN regexp_full_match(regexp_replace(votes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN TRY_CAST(CASE WHEN regexp_extract(regexp_replace(votes, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN '0'
                               ELSE regexp_extract(regexp_replace(votes, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1) END AS BIGINT)
                 * CASE WHEN starts_with(regexp_replace(votes, '^\s+|\s+$', '', 'g'), '-') THEN -1 ELSE 1 END END AS n FROM listings_raw WHERE location = 'Central Bazaar')
SELECT name, address, CASE WHEN n BETWEEN -2147483648 AND 2147483647 THEN CAST(n AS INTEGER) END AS votes FROM v
