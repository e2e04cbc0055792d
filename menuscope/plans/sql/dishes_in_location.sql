WITH t AS (
  SELECT name, address, unnest(string_split(top_dishes, ',')) AS dish
  FROM listings_raw WHERE location = 'Central Bazaar' AND top_dishes IS NOT NULL
)
SELECT name, address, dish FROM t WHERE dish <> 'Invalid' ORDER BY dish COLLATE "C", name COLLATE "C" NULLS FIRST, address COLLATE "C" NULLS FIRST LIMIT 100
