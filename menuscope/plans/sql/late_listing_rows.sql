SELECT url, name, address, location, cuisine, top_dishes, price, rating, votes, scraped_at, landed_at,
       (epoch_us(landed_at) - epoch_us(scraped_at)) / 3600000000.0 AS delay_hours
FROM listings_raw
WHERE landed_at > scraped_at + INTERVAL 48 HOURS
