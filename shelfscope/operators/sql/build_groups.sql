-- Product groups of a batch with ids in name order.
WITH
-- include: staged
done AS (SELECT 1)
SELECT group_id, name FROM batch_groups
