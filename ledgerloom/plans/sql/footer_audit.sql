-- Footer record counts against the data lines of each typed section.
WITH l AS (
  SELECT feed_file, line_no,
         regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END, '\r$', '') AS line
  FROM feed_lines),
m AS (SELECT *, starts_with(line, 'HDR|') AS is_hdr,
             starts_with(line, 'FTR|') AND NOT starts_with(line, 'HDR|') AS is_ftr FROM l),
s AS (SELECT *, max(CASE WHEN is_hdr THEN line_no END)
                  OVER (PARTITION BY feed_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hdr_line FROM m),
c AS (SELECT *, min(CASE WHEN NOT is_hdr AND NOT is_ftr THEN line_no END)
                  OVER (PARTITION BY feed_file, hdr_line) AS column_line
      FROM s WHERE hdr_line IS NOT NULL),
sec AS (
  SELECT c.feed_file, c.hdr_line, any_value(substr(h.line, 5)) AS table_name,
         count(*) FILTER (WHERE NOT c.is_hdr AND NOT c.is_ftr AND c.line_no > c.column_line
                          AND NOT regexp_matches(c.line, '^\s*$')) AS data_lines,
         arg_min(c.line, c.line_no) FILTER (WHERE c.is_ftr) AS footer
  FROM c JOIN m h ON h.feed_file = c.feed_file AND h.line_no = c.hdr_line
  GROUP BY c.feed_file, c.hdr_line),
f AS (SELECT *, CASE WHEN regexp_matches(footer, '^FTR\|RECORDCOUNT\|')
                     THEN TRY_CAST(trim(regexp_extract(footer, '^FTR\|RECORDCOUNT\|(.*)$', 1)) AS BIGINT) END AS footer_count
      FROM sec)
SELECT feed_file, hdr_line, table_name, data_lines, footer_count,
       CASE WHEN footer_count IS NULL THEN 'missing' WHEN footer_count = data_lines THEN 'match' ELSE 'mismatch' END AS status
FROM f
