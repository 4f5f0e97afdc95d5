-- Review rows and distinct products per product group and customer.
SELECT g.name AS group_name, r.customer_id, count(*) AS num_reviews,
       count(DISTINCT r.asin) AS n_products
FROM review r
JOIN product p ON r.asin = p.asin
JOIN product_group g ON p.group_id = g.group_id
GROUP BY g.name, r.customer_id
