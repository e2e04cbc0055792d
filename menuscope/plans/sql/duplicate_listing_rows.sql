SELECT url, name, address, location, cuisine, top_dishes, price, rating, votes, scraped_at, landed_at,
       count(*) AS copies
FROM listings_raw
GROUP BY ALL
HAVING count(*) > 1
