-- One nested row per strict record with an ASIN.
WITH
-- include: strict
sims AS (
  SELECT file_name, record_line, list(similar_asin ORDER BY pos) AS similars
  FROM capped_similar GROUP BY file_name, record_line
),
one_path AS (
  SELECT file_name, record_line, path_no,
         list({'name': name, 'id': category_id} ORDER BY depth) AS path
  FROM category_paths GROUP BY file_name, record_line, path_no
),
paths AS (
  SELECT file_name, record_line, list(path ORDER BY path_no) AS category_paths
  FROM one_path GROUP BY file_name, record_line
),
revs AS (
  SELECT file_name, record_line,
         list({'review_date': review_date, 'customer_id': customer_id, 'rating': rating,
               'votes': votes, 'helpful': helpful} ORDER BY line_no) AS reviews
  FROM valid_strict_reviews GROUP BY file_name, record_line
)
SELECT r.file_name, r.record_line, r.asin, r.title, r.group_name, r.salesrank,
       coalesce(s.similars, []) AS similars, coalesce(p.category_paths, []) AS category_paths,
       coalesce(v.reviews, []) AS reviews
FROM strict_records r
LEFT JOIN sims s USING (file_name, record_line)
LEFT JOIN paths p USING (file_name, record_line)
LEFT JOIN revs v USING (file_name, record_line)
WHERE r.asin IS NOT NULL
