-- Staged rows breaking the catalog's row and foreign-key rules.
WITH
-- include: staged
done AS (SELECT 1)
SELECT 'rating_range' AS rule, count(*) AS n_violations FROM staged_reviews WHERE rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'review_unknown_product', count(*) FROM staged_reviews
  WHERE asin NOT IN (SELECT asin FROM staged_products)
UNION ALL SELECT 'category_unknown_product', count(*) FROM staged_categories
  WHERE asin NOT IN (SELECT asin FROM staged_products)
UNION ALL SELECT 'similar_unknown_end', count(*) FROM staged_similar
  WHERE asin NOT IN (SELECT asin FROM staged_products) OR similar_asin NOT IN (SELECT asin FROM staged_products)
UNION ALL SELECT 'empty_asin', count(*) FROM staged_products WHERE asin = ''
