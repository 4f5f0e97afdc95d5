src AS (
  SELECT file_name, line_no, regexp_replace(line, '\s+$', '') AS text FROM dump_lines
),
scan AS (
  SELECT file_name, line_no, text,
         coalesce(max(CASE WHEN text = '' THEN line_no END) OVER w, 0) AS last_blank,
         max(CASE WHEN starts_with(text, 'ASIN:') THEN line_no END) OVER w AS asin_line,
         max(line_no) OVER (PARTITION BY file_name) AS file_last_line
  FROM src
  WINDOW w AS (PARTITION BY file_name ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
lenient_lines AS (
  SELECT s.file_name, s.line_no, s.text, s.last_blank + 1 AS first_line, s.file_last_line,
         CASE WHEN s.asin_line > s.last_blank
              THEN regexp_replace(substr(a.text, 6), '^\s+|\s+$', '', 'g') END AS asin
  FROM scan s LEFT JOIN src a ON a.file_name = s.file_name AND a.line_no = s.asin_line
  WHERE s.text <> ''
),
lenient_records AS (
  SELECT file_name, first_line, max(line_no) AS last_line,
         CAST(count(*) AS INTEGER) AS n_lines,
         max(line_no) < max(file_last_line) AS closed,
         arg_max_null(regexp_replace(substr(text, 6), '^\s+|\s+$', '', 'g'), line_no)
           FILTER (WHERE starts_with(text, 'ASIN:')) AS asin,
         arg_max_null(regexp_replace(split_part(text, 'title:', 2), '^\s+|\s+$', '', 'g'), line_no)
           FILTER (WHERE starts_with(text, '  title:')) AS title,
         arg_max_null(CASE WHEN regexp_full_match(regexp_replace(substr(text, 13), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                           THEN TRY_CAST(regexp_replace(substr(text, 13), '^\s+|\s+$', '', 'g') AS INTEGER) END,
                      line_no)
           FILTER (WHERE starts_with(text, '  salesrank:')) AS salesrank,
         arg_max_null(regexp_replace(substr(text, 9), '^\s+|\s+$', '', 'g'), line_no)
           FILTER (WHERE starts_with(text, '  group:')) AS group_name
  FROM lenient_lines GROUP BY file_name, first_line
),
staged_products AS (
  SELECT file_name, first_line AS record_line, asin, title, salesrank, group_name
  FROM lenient_records WHERE closed AND asin IS NOT NULL
),
similar_lines AS (
  SELECT file_name, line_no, asin,
         string_split_regex(regexp_replace(text, '^\s+|\s+$', '', 'g'), '\s+') AS tokens
  FROM lenient_lines WHERE asin <> '' AND starts_with(text, '  similar:')
),
similar_positions AS (
  SELECT file_name, line_no, asin, tokens, unnest(range(3, len(tokens) + 1)) AS i FROM similar_lines
),
staged_similar AS (
  SELECT file_name, line_no, CAST(i - 2 AS INTEGER) AS pos, asin, tokens[i] AS similar_asin
  FROM similar_positions
),
category_lines AS (
  SELECT file_name, line_no, asin,
         list_filter(string_split(regexp_replace(text, '^\s+|\s+$', '', 'g'), '|'), lambda x: x <> '') AS pieces
  FROM lenient_lines
  WHERE asin IS NOT NULL AND starts_with(regexp_replace(text, '^\s+', ''), '|')
),
staged_categories AS (
  SELECT file_name, line_no, CAST(unnest(range(1, len(pieces) + 1)) AS INTEGER) AS pos, asin,
         unnest(pieces) AS category
  FROM category_lines
),
review_candidates AS (
  SELECT file_name, line_no, asin, text,
         regexp_matches(text, '(?i)(\d{4}-\d{1,2}-\d{1,2})\s+(?:cutomer|customer):\s*(\S+)\s+rating:\s*(\d+)\s+votes:\s*(\d+)\s+helpful:\s*(\d+)') AS matched,
         TRY_CAST(regexp_extract(text, '(?i)(\d{4}-\d{1,2}-\d{1,2})\s+(?:cutomer|customer):\s*(\S+)\s+rating:\s*(\d+)\s+votes:\s*(\d+)\s+helpful:\s*(\d+)', 1) AS DATE) AS d,
         regexp_extract(text, '(?i)(\d{4}-\d{1,2}-\d{1,2})\s+(?:cutomer|customer):\s*(\S+)\s+rating:\s*(\d+)\s+votes:\s*(\d+)\s+helpful:\s*(\d+)', 2) AS customer_id,
         TRY_CAST(regexp_extract(text, '(?i)(\d{4}-\d{1,2}-\d{1,2})\s+(?:cutomer|customer):\s*(\S+)\s+rating:\s*(\d+)\s+votes:\s*(\d+)\s+helpful:\s*(\d+)', 3) AS INTEGER) AS rating,
         TRY_CAST(regexp_extract(text, '(?i)(\d{4}-\d{1,2}-\d{1,2})\s+(?:cutomer|customer):\s*(\S+)\s+rating:\s*(\d+)\s+votes:\s*(\d+)\s+helpful:\s*(\d+)', 4) AS INTEGER) AS votes,
         TRY_CAST(regexp_extract(text, '(?i)(\d{4}-\d{1,2}-\d{1,2})\s+(?:cutomer|customer):\s*(\S+)\s+rating:\s*(\d+)\s+votes:\s*(\d+)\s+helpful:\s*(\d+)', 5) AS INTEGER) AS helpful
  FROM lenient_lines
  WHERE asin IS NOT NULL AND starts_with(text, '    ')
    AND NOT starts_with(regexp_replace(text, '^\s+', ''), '|')
),
review_checked AS (
  SELECT *, CASE WHEN year(d) >= 1 THEN d END AS review_date FROM review_candidates
),
staged_reviews AS (
  SELECT file_name, line_no, asin, customer_id, review_date, rating, votes, helpful
  FROM review_checked
  WHERE matched AND review_date IS NOT NULL AND rating IS NOT NULL
    AND votes IS NOT NULL AND helpful IS NOT NULL
),
batch_products AS (
  SELECT asin, title, salesrank, coalesce(group_name, 'Unknown') AS group_name
  FROM (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY file_name, record_line) AS rn
        FROM staged_products) WHERE rn = 1
),
batch_groups AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS group_id, name
  FROM (SELECT group_name AS name FROM staged_products WHERE group_name IS NOT NULL
        UNION SELECT 'Unknown')
),
batch_customers AS (
  SELECT DISTINCT customer_id FROM staged_reviews
),
batch_categories AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS category_id, name
  FROM (SELECT DISTINCT category AS name FROM staged_categories)
),
batch_product_categories AS (
  SELECT DISTINCT asin, category FROM staged_categories
  WHERE asin IN (SELECT asin FROM batch_products)
),
batch_similar_edges AS (
  SELECT DISTINCT asin, similar_asin FROM staged_similar
  WHERE asin IN (SELECT asin FROM staged_products)
    AND similar_asin IN (SELECT asin FROM staged_products)
),
batch_reviews AS (
  SELECT asin, customer_id, review_date, rating, votes, helpful
  FROM (SELECT *, row_number() OVER (PARTITION BY asin, customer_id, review_date
                                     ORDER BY file_name, line_no) AS rn
        FROM staged_reviews
        WHERE rating BETWEEN 1 AND 5 AND asin IN (SELECT asin FROM batch_products))
  WHERE rn = 1
),
