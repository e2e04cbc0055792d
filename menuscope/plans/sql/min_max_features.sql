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
s AS (SELECT *, stddev_samp(location_index) OVER () AS sl, stddev_samp(price) OVER () AS sp, stddev_samp(rating) OVER () AS sr FROM f),
z AS (SELECT name, location, price, rating,
             CASE WHEN sl > 0 THEN location_index / sl ELSE 0.0 END AS a,
             CASE WHEN sp > 0 THEN price / sp ELSE 0.0 END AS b,
             CASE WHEN sr > 0 THEN rating / sr ELSE 0.0 END AS c FROM s),
m AS (SELECT *, min(a) OVER () AS a0, max(a) OVER () AS a1, min(b) OVER () AS b0, max(b) OVER () AS b1,
             min(c) OVER () AS c0, max(c) OVER () AS c1 FROM z)
SELECT name, location, price, rating,
       CASE WHEN a1 = a0 THEN 0.5 ELSE (a - a0) / (a1 - a0) END AS mm_location,
       CASE WHEN b1 = b0 THEN 0.5 ELSE (b - b0) / (b1 - b0) END AS mm_price,
       CASE WHEN c1 = c0 THEN 0.5 ELSE (c - c0) / (c1 - c0) END AS mm_rating
FROM m
