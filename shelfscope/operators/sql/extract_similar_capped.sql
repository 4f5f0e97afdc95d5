-- Strict similar ids, cut to each line's declared count.
WITH
-- include: strict
done AS (SELECT 1)
SELECT file_name, record_line, pos, asin, similar_asin FROM capped_similar
