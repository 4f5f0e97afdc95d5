-- Mean rating per review day of the most reviewed product, rounded half away from zero.
WITH target AS (
  SELECT asin FROM review GROUP BY asin ORDER BY count(*) DESC, asin LIMIT 1
)
SELECT review_date,
       CAST(round(CAST(avg(rating) AS DECIMAL(30,12)), 2) AS DECIMAL(15,2)) AS avg_rating
FROM review WHERE asin = (SELECT asin FROM target)
GROUP BY review_date ORDER BY review_date
