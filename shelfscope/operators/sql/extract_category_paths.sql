-- Strict category paths as ordered (name, id) pieces.
WITH
-- include: strict
done AS (SELECT 1)
SELECT file_name, record_line, asin, path_no, depth, name, category_id FROM category_paths
