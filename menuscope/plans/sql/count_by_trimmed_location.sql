SELECT trim(location, ' ') AS location, count(*) AS count
FROM listings_raw GROUP BY trim(location, ' ') ORDER BY count DESC
