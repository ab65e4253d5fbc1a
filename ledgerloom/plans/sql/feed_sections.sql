-- Every section of every file under both dialects, by running windows over each file.
WITH raw AS (
  SELECT feed_file, line_no, CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line
  FROM feed_lines),
ends AS (SELECT feed_file, max(line_no) AS file_end FROM feed_lines GROUP BY feed_file),
tl AS (SELECT feed_file, line_no, regexp_replace(line, '\r$', '') AS line FROM raw),
tm AS (SELECT *, starts_with(line, 'HDR|') AS is_hdr,
              starts_with(line, 'FTR|') AND NOT starts_with(line, 'HDR|') AS is_ftr,
              CASE WHEN starts_with(line, 'HDR|') THEN substr(line, 5) END AS name FROM tl),
dl AS (SELECT feed_file, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS line FROM raw),
dm AS (SELECT *, regexp_matches(line, '^HDR\|[a-zA-Z0-9_]+$') AS is_hdr,
              starts_with(line, 'FTR|') AND NOT regexp_matches(line, '^HDR\|[a-zA-Z0-9_]+$') AS is_ftr,
              CASE WHEN regexp_matches(line, '^HDR\|[a-zA-Z0-9_]+$') THEN lower(substr(line, 5)) END AS name
       FROM dl WHERE line <> ''),
both_dialects AS (
  SELECT 'typed' AS dialect, * FROM tm
  UNION ALL SELECT 'dynamic', * FROM dm),
s AS (SELECT *, max(CASE WHEN is_hdr THEN line_no END)
                  OVER (PARTITION BY dialect, feed_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hdr_line
      FROM both_dialects),
hdrs AS (
  SELECT dialect, feed_file, line_no AS hdr_line, name AS table_name,
         lead(line_no) OVER (PARTITION BY dialect, feed_file ORDER BY line_no) AS next_hdr
  FROM both_dialects WHERE is_hdr),
facts AS (
  SELECT dialect, feed_file, hdr_line,
         arg_min(line, line_no) FILTER (WHERE NOT is_hdr AND (dialect = 'dynamic' OR NOT is_ftr)) AS first_text,
         min(line_no) FILTER (WHERE NOT is_hdr AND (dialect = 'dynamic' OR NOT is_ftr)) AS first_line,
         arg_min(line, line_no) FILTER (WHERE is_ftr) AS footer
  FROM s WHERE hdr_line IS NOT NULL GROUP BY 1, 2, 3),
j AS (
  SELECT h.dialect, h.feed_file, h.hdr_line, coalesce(h.next_hdr - 1, e.file_end) AS end_line, h.table_name,
         CASE WHEN f.first_text IS NULL OR (h.dialect = 'dynamic' AND starts_with(f.first_text, 'FTR|')) THEN NULL
              ELSE f.first_line END AS column_line,
         CASE WHEN f.first_text IS NULL OR (h.dialect = 'dynamic' AND starts_with(f.first_text, 'FTR|')) THEN NULL
              WHEN h.dialect = 'dynamic'
                THEN list_transform(string_split(f.first_text, '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))
              ELSE string_split(f.first_text, '|') END AS columns,
         CASE WHEN regexp_matches(f.footer, '^FTR\|RECORDCOUNT\|')
              THEN TRY_CAST(trim(regexp_extract(f.footer, '^FTR\|RECORDCOUNT\|(.*)$', 1)) AS BIGINT) END AS footer_count
  FROM hdrs h JOIN ends e ON e.feed_file = h.feed_file
  LEFT JOIN facts f ON f.dialect = h.dialect AND f.feed_file = h.feed_file AND f.hdr_line = h.hdr_line)
SELECT dialect, feed_file, hdr_line, end_line, table_name, column_line, columns, footer_count FROM j
