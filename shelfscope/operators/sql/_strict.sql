strict_src AS (
  SELECT file_name, line_no, line,
         max(CASE WHEN starts_with(line, 'Id:') THEN line_no END) OVER w AS record_line,
         max(CASE WHEN regexp_matches(line, '^\s{2}reviews:') THEN line_no END) OVER w AS last_rev,
         max(CASE WHEN regexp_matches(line, '^\s{2}categories:\s+\d') THEN line_no END) OVER w AS last_cat
  FROM dump_lines
  WINDOW w AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
strict_lines AS (
  SELECT *, coalesce(last_rev >= record_line AND (last_cat IS NULL OR last_cat < last_rev), false) AS in_reviews
  FROM strict_src WHERE record_line IS NOT NULL
),
strict_records AS (
  SELECT file_name, record_line,
         max(CASE WHEN line_no = record_line
                  THEN TRY_CAST(regexp_extract(line, '^Id:\s*(\d+)', 1) AS BIGINT) END) AS product_id,
         arg_max(regexp_extract(line, '^ASIN:\s+(\S+)', 1), line_no)
           FILTER (WHERE regexp_matches(line, '^ASIN:\s+\S')) AS asin,
         arg_max_null(regexp_replace(regexp_extract(line, '^\s{2}title:\s+(.*)', 1), '^\s+|\s+$', '', 'g'), line_no)
           FILTER (WHERE regexp_matches(line, '^\s{2}title:\s')) AS title,
         arg_max(regexp_extract(line, '^\s{2}group:\s+([\pL\pN_]+)', 1), line_no)
           FILTER (WHERE regexp_matches(line, '^\s{2}group:\s+[\pL\pN_]')) AS group_name,
         arg_max_null(CASE WHEN regexp_extract(line, '^\s{2}salesrank:\s+(\d+|NA)', 1) <> 'NA'
                           THEN TRY_CAST(regexp_extract(line, '^\s{2}salesrank:\s+(\d+|NA)', 1) AS INTEGER) END,
                      line_no)
           FILTER (WHERE regexp_matches(line, '^\s{2}salesrank:\s+(\d|NA)')) AS salesrank
  FROM strict_lines GROUP BY file_name, record_line
),
sim_lines AS (
  SELECT l.file_name, l.record_line, l.line_no, r.asin,
         TRY_CAST(regexp_extract(l.line, '^\s{2}similar:\s+(\d+)\s+(.*)', 1) AS BIGINT) AS cnt,
         list_filter(string_split_regex(regexp_extract(l.line, '^\s{2}similar:\s+(\d+)\s+(.*)', 2), '\s+'),
                     lambda x: x <> '') AS toks
  FROM strict_lines l JOIN strict_records r USING (file_name, record_line)
  WHERE r.asin IS NOT NULL AND regexp_matches(l.line, '^\s{2}similar:\s+(\d+)\s+(.*)')
),
sim_kept AS (
  SELECT file_name, record_line, line_no, asin,
         list_slice(toks, 1, least(coalesce(cnt, len(toks)), len(toks))) AS ids FROM sim_lines
),
sim_rows AS (
  SELECT file_name, record_line, line_no, asin, unnest(ids) AS similar_asin,
         unnest(range(1, len(ids) + 1)) AS k FROM sim_kept
),
capped_similar AS (
  SELECT file_name, record_line,
         CAST(row_number() OVER (PARTITION BY file_name, record_line ORDER BY line_no, k) AS INTEGER) AS pos,
         asin, similar_asin FROM sim_rows
),
path_lines AS (
  SELECT l.file_name, l.record_line, l.line_no, r.asin,
         list_filter(string_split(substr(l.line, 5), '|'), lambda x: x <> '') AS pieces
  FROM strict_lines l JOIN strict_records r USING (file_name, record_line)
  WHERE r.asin IS NOT NULL AND regexp_matches(l.line, '^\s{3}\|')
),
path_pieces AS (
  SELECT file_name, record_line, line_no, asin, unnest(pieces) AS piece,
         unnest(range(1, len(pieces) + 1)) AS k FROM path_lines
),
parsed_pieces AS (
  SELECT *, regexp_extract(piece, '^(.*?)\[(\d+)\]', 1) AS name,
         TRY_CAST(regexp_extract(piece, '^(.*?)\[(\d+)\]', 2) AS INTEGER) AS category_id
  FROM path_pieces WHERE regexp_matches(piece, '^(.*?)\[(\d+)\]')
),
kept_paths AS (
  SELECT DISTINCT file_name, record_line, line_no FROM parsed_pieces
),
numbered_paths AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_name, record_line ORDER BY line_no) AS INTEGER) AS path_no
  FROM kept_paths
),
category_paths AS (
  SELECT p.file_name, p.record_line, p.asin, n.path_no,
         CAST(row_number() OVER (PARTITION BY p.file_name, p.line_no ORDER BY p.k) AS INTEGER) AS depth,
         p.name, p.category_id, p.line_no
  FROM parsed_pieces p JOIN numbered_paths n USING (file_name, record_line, line_no)
),
strict_reviews AS (
  SELECT l.file_name, l.line_no, l.record_line, r.asin,
         regexp_extract(l.line, '^\s{4}(\d{4}-\d{1,2}-\d{1,2})\s+cutomer:\s+(\S+)\s+rating:\s+(\d)\s+votes:\s+(\d+)\s+helpful:\s+(\d+)', 2) AS customer_id,
         TRY_CAST(regexp_extract(l.line, '^\s{4}(\d{4}-\d{1,2}-\d{1,2})\s+cutomer:\s+(\S+)\s+rating:\s+(\d)\s+votes:\s+(\d+)\s+helpful:\s+(\d+)', 1) AS DATE) AS review_date,
         TRY_CAST(regexp_extract(l.line, '^\s{4}(\d{4}-\d{1,2}-\d{1,2})\s+cutomer:\s+(\S+)\s+rating:\s+(\d)\s+votes:\s+(\d+)\s+helpful:\s+(\d+)', 3) AS INTEGER) AS rating,
         TRY_CAST(regexp_extract(l.line, '^\s{4}(\d{4}-\d{1,2}-\d{1,2})\s+cutomer:\s+(\S+)\s+rating:\s+(\d)\s+votes:\s+(\d+)\s+helpful:\s+(\d+)', 4) AS INTEGER) AS votes,
         TRY_CAST(regexp_extract(l.line, '^\s{4}(\d{4}-\d{1,2}-\d{1,2})\s+cutomer:\s+(\S+)\s+rating:\s+(\d)\s+votes:\s+(\d+)\s+helpful:\s+(\d+)', 5) AS INTEGER) AS helpful
  FROM strict_lines l JOIN strict_records r USING (file_name, record_line)
  WHERE r.asin IS NOT NULL AND l.in_reviews
    AND regexp_matches(l.line, '^\s{4}(\d{4}-\d{1,2}-\d{1,2})\s+cutomer:\s+(\S+)\s+rating:\s+(\d)\s+votes:\s+(\d+)\s+helpful:\s+(\d+)')
),
valid_strict_reviews AS (
  SELECT * FROM strict_reviews
  WHERE review_date IS NOT NULL AND year(review_date) >= 1 AND votes IS NOT NULL AND helpful IS NOT NULL
),
