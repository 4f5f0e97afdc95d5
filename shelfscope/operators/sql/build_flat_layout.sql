-- Products table of the flat layout: the first strict record of each ASIN.
WITH
-- include: strict
done AS (SELECT 1)
SELECT asin, product_id, title, group_name, salesrank
FROM (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY file_name, record_line) AS rn
      FROM strict_records WHERE asin IS NOT NULL)
WHERE rn = 1
