-- Row counts after deleting every untitled product and the rows that depend on it.
WITH gone AS (SELECT DISTINCT asin FROM product WHERE title IS NULL AND asin IS NOT NULL)
SELECT 'product_group' AS table_name, count(*) AS n_rows FROM product_group
UNION ALL SELECT 'category', count(*) FROM category
UNION ALL SELECT 'reviewer', count(*) FROM reviewer
UNION ALL SELECT 'product', count(*) FROM product
  WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM gone)
UNION ALL SELECT 'product_category', count(*) FROM product_category
  WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM gone)
UNION ALL SELECT 'product_similar', count(*) FROM product_similar
  WHERE (asin IS NULL OR asin NOT IN (SELECT asin FROM gone))
    AND (similar_asin IS NULL OR similar_asin NOT IN (SELECT asin FROM gone))
UNION ALL SELECT 'review', count(*) FROM review
  WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM gone)
