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
SELECT t.name, t.cuisine, c.index AS cuisine_index, n.index AS name_index,
       CAST((SELECT count(*) FROM cuisines) - 1 + (SELECT count(*) FROM names) - 1 AS INTEGER) AS width,
       CASE WHEN c.index < (SELECT count(*) FROM cuisines) - 1 THEN c.index END AS cuisine_pos,
       CAST(CASE WHEN n.index < (SELECT count(*) FROM names) - 1 THEN (SELECT count(*) FROM cuisines) - 1 + n.index END AS INTEGER) AS name_pos
FROM training t JOIN cuisines c ON c.cuisine = t.cuisine JOIN names n ON n.name = t.name
