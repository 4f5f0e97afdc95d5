WITH seen AS (SELECT DISTINCT customer_id, asin FROM review),
votes AS (
  SELECT s.customer_id, l.similar_asin AS asin, count(DISTINCT s.asin) AS n_links
  FROM seen s JOIN product_similar l ON l.asin = s.asin
  WHERE NOT EXISTS (SELECT 1 FROM seen o WHERE o.customer_id = s.customer_id AND o.asin = l.similar_asin)
  GROUP BY ALL)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id
                          ORDER BY n_links DESC, salesrank ASC NULLS LAST, asin) AS pos,
       asin, n_links
FROM votes JOIN product USING (asin)
QUALIFY pos <= 10
