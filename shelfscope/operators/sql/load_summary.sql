-- Staged row counts per entity.
WITH
-- include: staged
done AS (SELECT 1)
SELECT 'products' AS entity, count(*) AS n_rows FROM staged_products
UNION ALL SELECT 'similar_pairs', count(*) FROM staged_similar
UNION ALL SELECT 'similar_pairs_kept', count(*) FROM staged_similar
  WHERE asin IN (SELECT asin FROM staged_products) AND similar_asin IN (SELECT asin FROM staged_products)
UNION ALL SELECT 'category_pairs', count(*) FROM staged_categories
UNION ALL SELECT 'customers', count(DISTINCT customer_id) FROM staged_reviews
UNION ALL SELECT 'reviews', count(*) FROM staged_reviews
