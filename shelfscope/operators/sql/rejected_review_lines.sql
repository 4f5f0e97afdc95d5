-- Review-position lines that yield no storable review, with the first reason.
WITH
-- include: staged
done AS (SELECT 1)
SELECT file_name, line_no, asin,
       CASE WHEN NOT matched THEN 'no_match'
            WHEN review_date IS NULL THEN 'bad_date'
            WHEN rating IS NULL OR votes IS NULL OR helpful IS NULL THEN 'out_of_range'
            ELSE 'bad_rating' END AS reason
FROM review_checked
WHERE NOT matched OR review_date IS NULL OR rating IS NULL OR votes IS NULL OR helpful IS NULL
   OR rating NOT BETWEEN 1 AND 5
