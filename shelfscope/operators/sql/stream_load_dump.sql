-- Products after loading every dump file in name order.
WITH
-- include: staged
done AS (SELECT 1)
SELECT p.asin, p.title, p.salesrank, g.name AS group_name
FROM product p LEFT JOIN product_group g ON g.group_id = p.group_id
UNION ALL
SELECT asin, title, salesrank, group_name FROM batch_products
WHERE asin NOT IN (SELECT asin FROM product WHERE asin IS NOT NULL)
