-- ASINs described by two or more records of the batch.
WITH
-- include: staged
counted AS (
  SELECT asin, count(*) AS n_records,
         count(DISTINCT {'t': title, 's': salesrank, 'g': group_name}) AS n_versions
  FROM staged_products GROUP BY asin HAVING count(*) >= 2
),
firsts AS (
  SELECT asin, file_name AS first_file, record_line AS first_line
  FROM (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY file_name, record_line) AS rn
        FROM staged_products) WHERE rn = 1
)
SELECT c.asin, c.n_records, f.first_file, f.first_line, c.n_versions
FROM counted c JOIN firsts f USING (asin)
