WITH kept AS (
  SELECT name, location FROM listings_raw WHERE contains(cuisine, 'Biry') AND contains(location, 'Bazaar')
)
SELECT name, location, count(name) OVER (PARTITION BY location) AS location_count FROM kept ORDER BY location_count DESC
