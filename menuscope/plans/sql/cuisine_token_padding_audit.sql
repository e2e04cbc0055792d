WITH t AS (SELECT unnest(string_split(cuisine, ',')) AS token FROM listings_raw WHERE cuisine IS NOT NULL)
SELECT token, trim(token, ' ') AS trimmed, CAST(length(token) AS INTEGER) AS raw_length,
       CAST(length(trim(token, ' ')) AS INTEGER) AS trimmed_length, count(*) AS occurrences
FROM t GROUP BY token
