-- For every source product, up to ten similar items with a strictly lower sales rank.
WITH matched AS (
  SELECT ps.asin, ps.similar_asin, d.title, d.salesrank
  FROM product_similar ps
  JOIN product s ON ps.asin = s.asin
  JOIN product d ON ps.similar_asin = d.asin
  WHERE d.salesrank < s.salesrank
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY salesrank, similar_asin) AS pos
  FROM matched
)
SELECT asin, CAST(pos AS INTEGER) AS pos, similar_asin, title, salesrank
FROM ranked WHERE pos <= 10
