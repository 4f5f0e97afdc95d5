-- Staged category tokens of every category path line.
WITH
-- include: staged
done AS (SELECT 1)
SELECT file_name, line_no, pos, asin, category FROM staged_categories
