-- Row counts of the seven tables loaded from a batch into an empty catalog.
WITH
-- include: staged
done AS (SELECT 1)
SELECT 'product_group' AS table_name, count(*) AS n_rows FROM batch_groups
UNION ALL SELECT 'category', count(*) FROM batch_categories
UNION ALL SELECT 'reviewer', count(*) FROM batch_customers
UNION ALL SELECT 'product', count(*) FROM batch_products
UNION ALL SELECT 'product_category', count(*) FROM batch_product_categories
UNION ALL SELECT 'product_similar', count(*) FROM batch_similar_edges
UNION ALL SELECT 'review', count(*) FROM batch_reviews
