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
scrapes AS (
  SELECT *, row_number() OVER (PARTITION BY url, scraped_at ORDER BY landed_at DESC, name DESC NULLS LAST,
    address DESC NULLS LAST, location DESC NULLS LAST, cuisine DESC NULLS LAST, top_dishes DESC NULLS LAST,
    price DESC NULLS LAST, rating DESC NULLS LAST) AS place
  FROM typed
),
rated AS (
  SELECT trim(location, ' ') AS location, CAST(date_trunc('week', scraped_at) AS DATE) AS week, rating_num AS rating,
         lag(rating_num) OVER (PARTITION BY url ORDER BY scraped_at) AS before
  FROM scrapes WHERE place = 1 AND rating_num IS NOT NULL AND NOT isnan(rating_num)
)
SELECT location, week, count(*) AS scrapes, avg(rating) AS avg_rating, count(before) AS rescrapes,
       avg(before) AS avg_before, avg(rating) FILTER (before IS NOT NULL) AS avg_after
FROM rated GROUP BY location, week
