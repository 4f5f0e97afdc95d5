-- Exact-form reviews inside reviews sections of strict records.
WITH
-- include: strict
done AS (SELECT 1)
SELECT file_name, line_no, asin, customer_id, review_date, rating, votes, helpful FROM valid_strict_reviews
