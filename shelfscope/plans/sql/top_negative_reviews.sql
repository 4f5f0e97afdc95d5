-- A product's five worst reviews: lowest rating, then most helpful votes.
WITH target AS (
  SELECT asin FROM review GROUP BY asin ORDER BY count(*) DESC, asin LIMIT 1
)
SELECT review_date, customer_id, rating, votes, helpful
FROM review WHERE asin = (SELECT asin FROM target)
ORDER BY rating ASC NULLS LAST, helpful DESC NULLS FIRST, review_date, customer_id,
         votes NULLS LAST
LIMIT 5
