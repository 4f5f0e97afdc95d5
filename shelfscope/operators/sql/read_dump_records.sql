-- Records: maximal runs of non-blank lines of each dump file.
WITH
-- include: staged
done AS (SELECT 1)
SELECT file_name, first_line, last_line, n_lines, asin, closed FROM lenient_records
