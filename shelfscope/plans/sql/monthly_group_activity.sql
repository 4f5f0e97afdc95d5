-- Reviews, distinct reviewers, mean rating and mean usefulness per group and month.
SELECT g.name AS group_name, CAST(date_trunc('month', r.review_date) AS DATE) AS month,
       count(*) AS n_reviews, count(DISTINCT r.customer_id) AS n_customers,
       CAST(round(CAST(avg(r.rating) AS DECIMAL(30,12)), 2) AS DECIMAL(15,2)) AS avg_rating,
       CAST(round(CAST(avg(CASE WHEN r.votes > 0 THEN r.helpful::DOUBLE / r.votes ELSE 0 END)
                       AS DECIMAL(30,12)), 2) AS DECIMAL(15,2)) AS avg_usefulness
FROM review r
JOIN product p ON r.asin = p.asin
JOIN product_group g ON p.group_id = g.group_id
GROUP BY g.name, CAST(date_trunc('month', r.review_date) AS DATE)
