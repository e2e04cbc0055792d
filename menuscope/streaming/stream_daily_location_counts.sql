SELECT trim(location, ' ') AS location, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS count
FROM listings_raw
WHERE landed_at <= scraped_at + INTERVAL 48 HOURS
GROUP BY ALL
