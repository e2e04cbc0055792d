WITH v AS (
  SELECT 'price' AS field, price AS raw, 0 AS is_votes FROM listings_raw
  UNION ALL SELECT 'rating', rating, 0 FROM listings_raw
  UNION ALL SELECT 'votes', votes, 1 FROM listings_raw
), s AS (
  SELECT field, raw, is_votes, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS t FROM v
), c AS (
  SELECT field,
         CASE WHEN raw IS NULL THEN 'nulls'
              WHEN t = 'Invalid' THEN 'sentinel'
              WHEN t = 'NaN' THEN 'nan'
              WHEN is_votes = 0 AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'valid'
              WHEN is_votes = 1 AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                   AND TRY_CAST(regexp_extract(t, '^([+-]?)', 1) || CASE WHEN regexp_extract(t, '^[+-]?([0-9]*)', 1) = '' THEN '0'
                        ELSE regexp_extract(t, '^[+-]?([0-9]*)', 1) END AS INTEGER) IS NOT NULL THEN 'valid'
              ELSE 'unparsable' END AS cat
  FROM s
)
SELECT field, count(*) AS rows, count(*) FILTER (WHERE cat = 'nulls') AS nulls,
       count(*) FILTER (WHERE cat = 'sentinel') AS sentinel, count(*) FILTER (WHERE cat = 'nan') AS nan,
       count(*) FILTER (WHERE cat = 'unparsable') AS unparsable, count(*) FILTER (WHERE cat = 'valid') AS valid
FROM c GROUP BY field
