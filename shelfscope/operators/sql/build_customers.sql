-- Distinct authors of parsed reviews.
WITH
-- include: staged
done AS (SELECT 1)
SELECT customer_id FROM batch_customers
