WITH t AS (
  SELECT url, name, address, unnest(string_split(top_dishes, ',')) AS dish
  FROM listings_raw WHERE top_dishes IS NOT NULL
)
SELECT url, name, address, dish FROM t WHERE dish <> 'Invalid'
