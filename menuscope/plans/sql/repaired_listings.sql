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
flagged AS (
  SELECT *, coalesce(rating_num > 5 AND NOT isnan(rating_num) AND price_num IS NULL, false) AS repaired FROM typed
)
SELECT url, name, address, location, cuisine, top_dishes, price, rating, votes, scraped_at, landed_at, repaired
FROM flagged WHERE NOT repaired
UNION ALL
SELECT url, name, CASE WHEN address IS NULL AND location IS NULL THEN NULL ELSE concat_ws(', ', address, location) END,
       cuisine, top_dishes, price, rating, votes, NULL, scraped_at, landed_at, repaired
FROM flagged WHERE repaired
