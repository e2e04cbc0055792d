WITH t AS (
  SELECT trim(location, ' ') AS location, trim(unnest(string_split(cuisine, ',')), ' ') AS cuisine
  FROM listings_raw WHERE cuisine IS NOT NULL
)
SELECT location, cuisine, count(*) AS count FROM t GROUP BY location, cuisine
