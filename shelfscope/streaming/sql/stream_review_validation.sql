-- Review rows that fail a catalog rule, with the first failed rule.
WITH judged AS (
  SELECT r.*,
         CASE WHEN r.asin IS NULL OR r.customer_id IS NULL OR r.review_date IS NULL THEN 'null_key'
              WHEN r.rating IS NOT NULL AND r.rating NOT BETWEEN 1 AND 5 THEN 'rating_range'
              WHEN r.asin NOT IN (SELECT asin FROM product WHERE asin IS NOT NULL) THEN 'unknown_product'
              WHEN r.customer_id NOT IN (SELECT customer_id FROM reviewer WHERE customer_id IS NOT NULL)
                THEN 'unknown_customer'
         END AS reason
  FROM review r
)
SELECT asin, customer_id, review_date, rating, votes, helpful, reason FROM judged
WHERE reason IS NOT NULL
