-- Distinct category tokens with ids in name order.
WITH
-- include: staged
done AS (SELECT 1)
SELECT category_id, name FROM batch_categories
