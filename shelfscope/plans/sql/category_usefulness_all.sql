-- Mean review usefulness per category over every review-link row of its products.
SELECT c.name AS category, count(*) AS n_rows,
       CAST(round(CAST(avg(CASE WHEN r.votes > 0 THEN r.helpful::DOUBLE / r.votes ELSE 0 END)
                       AS DECIMAL(30,12)), 2) AS DECIMAL(15,2)) AS avg_usefulness
FROM review r
JOIN product_category pc ON r.asin = pc.asin
JOIN category c ON pc.category_id = c.category_id
GROUP BY c.name
