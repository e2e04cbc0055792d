WITH parsed AS (
  SELECT *,
         regexp_replace(price, '^\s+|\s+$', '', 'g') AS price_txt,
         regexp_replace(rating, '^\s+|\s+$', '', 'g') AS rating_txt
  FROM listings_raw
),
typed AS (
  SELECT *,
         CASE WHEN price_txt = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(price_txt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(price_txt AS DOUBLE) END AS price_num,
         CASE WHEN rating_txt = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(rating_txt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(rating_txt AS DOUBLE) END AS rating_num
  FROM parsed
),
clean AS (
  SELECT trim(name, ' ') AS name, trim(address, ' ') AS address, trim(location, ' ') AS location,
         price_num AS price, rating_num AS rating
  FROM typed
  WHERE price_num IS NOT NULL AND rating_num IS NOT NULL AND NOT isnan(price_num) AND NOT isnan(rating_num)
),
pl AS (SELECT DISTINCT price FROM clean), rl AS (SELECT DISTINCT rating FROM clean),
pc AS (SELECT price, rating, count(*) AS n FROM clean GROUP BY price, rating)
SELECT CAST(pl.price AS VARCHAR) AS price_label, CAST(rl.rating AS VARCHAR) AS rating_label,
       coalesce(pc.n, 0) AS count
FROM pl CROSS JOIN rl LEFT JOIN pc ON pc.price = pl.price AND pc.rating = rl.rating
ORDER BY pl.price, rl.rating
