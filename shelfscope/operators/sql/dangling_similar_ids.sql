-- Similar ids naming no product of the batch or the catalog.
WITH
-- include: staged
done AS (SELECT 1)
SELECT asin, similar_asin, count(*) AS n_mentions FROM staged_similar
WHERE similar_asin NOT IN (SELECT asin FROM staged_products)
  AND similar_asin NOT IN (SELECT asin FROM product WHERE asin IS NOT NULL)
GROUP BY asin, similar_asin
