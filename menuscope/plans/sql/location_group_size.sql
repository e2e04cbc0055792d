SELECT url, name, location, count(*) OVER (PARTITION BY location) AS location_rows FROM listings_raw
