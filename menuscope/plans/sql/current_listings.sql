SELECT url, name, address, location, cuisine, top_dishes, price, rating, votes, scraped_at, landed_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY url
        ORDER BY scraped_at DESC, landed_at DESC, name DESC NULLS LAST, address DESC NULLS LAST,
                 location DESC NULLS LAST, cuisine DESC NULLS LAST, top_dishes DESC NULLS LAST,
                 price DESC NULLS LAST, rating DESC NULLS LAST, votes DESC NULLS LAST) AS rn
      FROM listings_raw) t
WHERE rn = 1
