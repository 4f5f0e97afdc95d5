-- Mean rating and row count per product and review day.
SELECT asin, review_date,
       CAST(round(CAST(avg(rating) AS DECIMAL(30,12)), 2) AS DECIMAL(15,2)) AS avg_rating,
       count(*) AS n_reviews
FROM review GROUP BY asin, review_date
