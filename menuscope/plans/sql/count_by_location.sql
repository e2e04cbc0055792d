SELECT location, count(*) AS count FROM listings_raw GROUP BY location ORDER BY count DESC
