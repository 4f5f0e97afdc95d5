-- Reviews per product group and star rating.
SELECT g.name AS group_name, r.rating, count(*) AS n_reviews
FROM review r
JOIN product p ON r.asin = p.asin
JOIN product_group g ON p.group_id = g.group_id
GROUP BY g.name, r.rating
