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
)
SELECT 'name' AS field, count(name) AS n, count(DISTINCT name) AS distinct_values, min(name) AS min, max(name) AS max FROM clean
UNION ALL
SELECT 'address' AS field, count(address) AS n, count(DISTINCT address) AS distinct_values, min(address) AS min, max(address) AS max FROM clean
UNION ALL
SELECT 'location' AS field, count(location) AS n, count(DISTINCT location) AS distinct_values, min(location) AS min, max(location) AS max FROM clean
