WITH training AS (
  SELECT name, trim(unnest(string_split(cuisine, ',')), ' ') AS cuisine
  FROM listings_raw WHERE cuisine IS NOT NULL AND name IS NOT NULL
),
cuisines AS (
  SELECT cuisine, CAST(row_number() OVER (ORDER BY count(*) DESC, cuisine COLLATE "C") - 1 AS INTEGER) AS index, count(*) AS frequency
  FROM training GROUP BY cuisine
),
names AS (
  SELECT name, CAST(row_number() OVER (ORDER BY count(*) DESC, name COLLATE "C") - 1 AS INTEGER) AS index, count(*) AS frequency
  FROM training GROUP BY name
)
SELECT cuisine, index, frequency FROM cuisines
