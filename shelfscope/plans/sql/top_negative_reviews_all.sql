-- Five worst reviews of every reviewed product.
WITH ranked AS (
  SELECT asin, review_date, customer_id, rating, votes, helpful,
         row_number() OVER (PARTITION BY asin ORDER BY rating ASC NULLS LAST,
                            helpful DESC NULLS FIRST, review_date, customer_id,
                            votes NULLS LAST) AS pos
  FROM review
)
SELECT asin, CAST(pos AS INTEGER) AS pos, review_date, customer_id, rating, votes, helpful
FROM ranked WHERE pos <= 5
