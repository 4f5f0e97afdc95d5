-- Rows an append of the dump batch adds to each stored table.
WITH
-- include: append
done AS (SELECT 1)
SELECT 'product_group' AS table_name, count(*) AS n_added FROM new_groups
UNION ALL SELECT 'category', count(*) FROM new_categories
UNION ALL SELECT 'reviewer', count(*) FROM added_reviewers
UNION ALL SELECT 'product', count(*) FROM added_products
UNION ALL SELECT 'product_category', count(*) FROM added_links
UNION ALL SELECT 'product_similar', count(*) FROM added_edges
UNION ALL SELECT 'review', count(*) FROM added_reviews
