-- Violations of keys, unique names, NOT NULL, foreign keys and the rating range.
SELECT 'product_group' AS table_name, 'not_null' AS rule,
       count(*) FILTER (WHERE group_id IS NULL OR name IS NULL) AS n_violations FROM product_group
UNION ALL SELECT 'product_group', 'primary_key',
       count(*) FILTER (WHERE group_id IS NOT NULL) - count(DISTINCT group_id) FROM product_group
UNION ALL SELECT 'product_group', 'unique_name',
       count(*) FILTER (WHERE name IS NOT NULL) - count(DISTINCT name) FROM product_group
UNION ALL SELECT 'category', 'not_null',
       count(*) FILTER (WHERE category_id IS NULL OR name IS NULL) FROM category
UNION ALL SELECT 'category', 'primary_key',
       count(*) FILTER (WHERE category_id IS NOT NULL) - count(DISTINCT category_id) FROM category
UNION ALL SELECT 'category', 'unique_name',
       count(*) FILTER (WHERE name IS NOT NULL) - count(DISTINCT name) FROM category
UNION ALL SELECT 'reviewer', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM reviewer
UNION ALL SELECT 'reviewer', 'primary_key',
       count(*) FILTER (WHERE customer_id IS NOT NULL) - count(DISTINCT customer_id) FROM reviewer
UNION ALL SELECT 'product', 'not_null',
       count(*) FILTER (WHERE asin IS NULL OR group_id IS NULL) FROM product
UNION ALL SELECT 'product', 'primary_key',
       count(*) FILTER (WHERE asin IS NOT NULL) - count(DISTINCT asin) FROM product
UNION ALL SELECT 'product', 'fk_group_id', count(*) FROM product
  WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM product_group WHERE group_id IS NOT NULL)
UNION ALL SELECT 'product_category', 'not_null',
       count(*) FILTER (WHERE asin IS NULL OR category_id IS NULL) FROM product_category
UNION ALL SELECT 'product_category', 'primary_key',
       (SELECT count(*) FROM product_category WHERE asin IS NOT NULL AND category_id IS NOT NULL)
       - (SELECT count(*) FROM (SELECT DISTINCT asin, category_id FROM product_category
                                WHERE asin IS NOT NULL AND category_id IS NOT NULL))
UNION ALL SELECT 'product_category', 'fk_asin', count(*) FROM product_category
  WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM product WHERE asin IS NOT NULL)
UNION ALL SELECT 'product_category', 'fk_category_id', count(*) FROM product_category
  WHERE category_id IS NOT NULL
    AND category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)
UNION ALL SELECT 'product_similar', 'not_null',
       count(*) FILTER (WHERE asin IS NULL OR similar_asin IS NULL) FROM product_similar
UNION ALL SELECT 'product_similar', 'primary_key',
       (SELECT count(*) FROM product_similar WHERE asin IS NOT NULL AND similar_asin IS NOT NULL)
       - (SELECT count(*) FROM (SELECT DISTINCT asin, similar_asin FROM product_similar
                                WHERE asin IS NOT NULL AND similar_asin IS NOT NULL))
UNION ALL SELECT 'product_similar', 'fk_asin', count(*) FROM product_similar
  WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM product WHERE asin IS NOT NULL)
UNION ALL SELECT 'product_similar', 'fk_similar_asin', count(*) FROM product_similar
  WHERE similar_asin IS NOT NULL AND similar_asin NOT IN (SELECT asin FROM product WHERE asin IS NOT NULL)
UNION ALL SELECT 'review', 'not_null',
       count(*) FILTER (WHERE asin IS NULL OR customer_id IS NULL OR review_date IS NULL) FROM review
UNION ALL SELECT 'review', 'primary_key',
       (SELECT count(*) FROM review WHERE asin IS NOT NULL AND customer_id IS NOT NULL AND review_date IS NOT NULL)
       - (SELECT count(*) FROM (SELECT DISTINCT asin, customer_id, review_date FROM review
                                WHERE asin IS NOT NULL AND customer_id IS NOT NULL AND review_date IS NOT NULL))
UNION ALL SELECT 'review', 'fk_asin', count(*) FROM review
  WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM product WHERE asin IS NOT NULL)
UNION ALL SELECT 'review', 'fk_customer_id', count(*) FROM review
  WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM reviewer WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'review', 'rating_range', count(*) FROM review
  WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
