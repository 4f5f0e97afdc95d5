-- Distinct product-category links of known products.
WITH
-- include: staged
done AS (SELECT 1)
SELECT asin, category FROM batch_product_categories
