-- Reviews and distinct reviewers per review day.
SELECT review_date, count(*) AS n_reviews, count(DISTINCT customer_id) AS n_customers
FROM review GROUP BY review_date
