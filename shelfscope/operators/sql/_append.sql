-- include: staged
known_products AS (
  SELECT asin FROM batch_products UNION SELECT asin FROM product
),
new_groups AS (
  SELECT name FROM (SELECT group_name AS name FROM staged_products WHERE group_name IS NOT NULL
                    UNION SELECT 'Unknown')
  WHERE name NOT IN (SELECT name FROM product_group WHERE name IS NOT NULL)
),
all_groups AS (
  SELECT group_id, name FROM product_group
  UNION ALL
  SELECT (SELECT coalesce(max(group_id), 0) FROM product_group)
         + row_number() OVER (ORDER BY name), name FROM new_groups
),
new_categories AS (
  SELECT DISTINCT category AS name FROM staged_categories
  WHERE category NOT IN (SELECT name FROM category WHERE name IS NOT NULL)
),
all_categories AS (
  SELECT category_id, name FROM category
  UNION ALL
  SELECT (SELECT coalesce(max(category_id), 0) FROM category)
         + row_number() OVER (ORDER BY name), name FROM new_categories
),
added_products AS (
  SELECT b.asin, b.title, b.salesrank, g.group_id FROM batch_products b
  JOIN all_groups g ON g.name = b.group_name
  WHERE b.asin NOT IN (SELECT asin FROM product WHERE asin IS NOT NULL)
),
added_reviewers AS (
  SELECT customer_id FROM batch_customers
  WHERE customer_id NOT IN (SELECT customer_id FROM reviewer WHERE customer_id IS NOT NULL)
),
added_links AS (
  SELECT DISTINCT s.asin, c.category_id FROM staged_categories s
  JOIN all_categories c ON c.name = s.category
  WHERE s.asin IN (SELECT asin FROM known_products)
    AND NOT EXISTS (SELECT 1 FROM product_category pc
                    WHERE pc.asin = s.asin AND pc.category_id = c.category_id)
),
added_edges AS (
  SELECT asin, similar_asin FROM batch_similar_edges e
  WHERE NOT EXISTS (SELECT 1 FROM product_similar ps
                    WHERE ps.asin = e.asin AND ps.similar_asin = e.similar_asin)
),
added_reviews AS (
  SELECT asin, customer_id, review_date, rating, votes, helpful
  FROM (SELECT *, row_number() OVER (PARTITION BY asin, customer_id, review_date
                                     ORDER BY file_name, line_no) AS rn
        FROM staged_reviews
        WHERE rating BETWEEN 1 AND 5 AND asin IN (SELECT asin FROM known_products)) r
  WHERE rn = 1
    AND NOT EXISTS (SELECT 1 FROM review s WHERE s.asin = r.asin
                    AND s.customer_id = r.customer_id AND s.review_date = r.review_date)
),
