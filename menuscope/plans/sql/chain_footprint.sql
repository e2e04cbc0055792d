WITH ranked AS (
  SELECT trim(name, ' ') AS name, trim(location, ' ') AS location,
         row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, landed_at DESC, listings_raw.name DESC NULLS LAST,
                            address DESC NULLS LAST, listings_raw.location DESC NULLS LAST) AS place
  FROM listings_raw
)
SELECT name, count(*) AS urls, count(DISTINCT CASE WHEN location NOT IN ('', 'Invalid') THEN location END) AS localities
FROM ranked WHERE place = 1 AND name <> '' GROUP BY name HAVING count(*) >= 2
