-- Staged products: closed records with an ASIN, fields from their last lines.
WITH
-- include: staged
done AS (SELECT 1)
SELECT file_name, record_line, asin, title, salesrank, group_name FROM staged_products
