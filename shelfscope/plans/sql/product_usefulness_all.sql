-- Mean review usefulness (helpful / votes, 0 without votes) and review count per product.
SELECT p.asin, p.title, count(*) AS n_reviews,
       CAST(round(CAST(avg(CASE WHEN r.votes > 0 THEN r.helpful::DOUBLE / r.votes ELSE 0 END)
                       AS DECIMAL(30,12)), 2) AS DECIMAL(15,2)) AS avg_usefulness
FROM review r JOIN product p ON r.asin = p.asin
GROUP BY p.asin, p.title
