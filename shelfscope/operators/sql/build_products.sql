-- Products of a batch: the first record of each ASIN wins.
WITH
-- include: staged
done AS (SELECT 1)
SELECT asin, title, salesrank, group_name FROM batch_products
