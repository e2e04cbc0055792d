WITH t AS (
  SELECT trim(location, ' ') AS location, trim(unnest(string_split(top_dishes, ',')), ' ') AS dish
  FROM listings_raw WHERE top_dishes IS NOT NULL
)
SELECT dish, count(*) AS listings, count(DISTINCT location) AS locations
FROM t WHERE dish <> '' AND dish <> 'Invalid' GROUP BY dish ORDER BY listings DESC
