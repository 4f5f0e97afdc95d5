-- Staged reviews: review lines the loader accepts.
WITH
-- include: staged
done AS (SELECT 1)
SELECT file_name, line_no, asin, customer_id, review_date, rating, votes, helpful FROM staged_reviews
