WITH t AS (
  SELECT url, name, unnest(string_split(cuisine, ',')) AS token,
         unnest(generate_series(1, len(string_split(cuisine, ',')))) AS token_no
  FROM listings_raw WHERE cuisine IS NOT NULL
)
SELECT url, name, CAST(token_no AS INTEGER) AS token_no, trim(token, ' ') AS cuisine FROM t
