-- Distinct similar links with both ends among the batch's products.
WITH
-- include: staged
done AS (SELECT 1)
SELECT asin, similar_asin FROM batch_similar_edges
