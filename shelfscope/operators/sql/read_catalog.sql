-- Rows read from each stored catalog table, repeats and dirt included.
SELECT 'product_group' AS table_name, count(*) AS n_rows FROM product_group
UNION ALL SELECT 'category', count(*) FROM category
UNION ALL SELECT 'reviewer', count(*) FROM reviewer
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'product_category', count(*) FROM product_category
UNION ALL SELECT 'product_similar', count(*) FROM product_similar
UNION ALL SELECT 'review', count(*) FROM review
