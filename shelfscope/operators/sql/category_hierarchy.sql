-- Category tokens with the token directly above them on some path.
WITH
-- include: staged
done AS (SELECT 1)
SELECT DISTINCT c.category, p.category AS parent
FROM staged_categories c
LEFT JOIN staged_categories p
  ON p.file_name = c.file_name AND p.line_no = c.line_no AND p.pos = c.pos - 1
