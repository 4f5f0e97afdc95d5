-- Staged similar ids: every token after the count on similar lines.
WITH
-- include: staged
done AS (SELECT 1)
SELECT file_name, line_no, pos, asin, similar_asin FROM staged_similar
