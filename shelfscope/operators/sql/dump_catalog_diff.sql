-- Batch winners classified against the stored catalog.
WITH
-- include: staged
done AS (SELECT 1)
SELECT b.asin,
       CASE WHEN p.asin IS NULL THEN 'new'
            WHEN b.title IS NOT DISTINCT FROM p.title AND b.salesrank IS NOT DISTINCT FROM p.salesrank
                 AND b.group_name IS NOT DISTINCT FROM g.name THEN 'same'
            ELSE 'changed' END AS status
FROM batch_products b
LEFT JOIN product p ON p.asin = b.asin
LEFT JOIN product_group g ON g.group_id = p.group_id
