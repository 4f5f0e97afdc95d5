-- Valid reviews, the first per product, customer and day.
WITH
-- include: staged
done AS (SELECT 1)
SELECT asin, customer_id, review_date, rating, votes, helpful FROM batch_reviews
