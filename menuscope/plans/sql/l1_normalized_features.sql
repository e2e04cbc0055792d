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
training AS (SELECT * FROM clean WHERE location IS NOT NULL),
counts AS (SELECT location, row_number() OVER (ORDER BY count(*) DESC, location COLLATE "C") - 1 AS li FROM training GROUP BY location),
f AS (SELECT t.name, t.location, t.price, t.rating, CAST(c.li AS DOUBLE) AS location_index FROM training t JOIN counts c USING (location)),
s AS (SELECT *, abs(location_index) + abs(price) + abs(rating) AS t FROM f)
SELECT name, location, price, rating, location_index,
       CASE WHEN t > 0 THEN location_index / t ELSE 0.0 END AS n_location,
       CASE WHEN t > 0 THEN price / t ELSE 0.0 END AS n_price,
       CASE WHEN t > 0 THEN rating / t ELSE 0.0 END AS n_rating
FROM s
