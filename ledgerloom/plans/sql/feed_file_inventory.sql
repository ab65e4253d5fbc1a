-- Per export file: date, lines, sections, rows the typed load keeps and footer problems.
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
f AS (SELECT *,
             CASE WHEN regexp_matches(footer, '^FTR\|RECORDCOUNT\|')
                  THEN TRY_CAST(trim(regexp_extract(footer, '^FTR\|RECORDCOUNT\|(.*)$', 1)) AS BIGINT) END AS footer_count,
             hdr_line = max(hdr_line) OVER (PARTITION BY feed_file, table_name) AS kept,
             table_name IN ('BRANCHES', 'EMPLOYEES', 'CUSTOMERS', 'ACCOUNTTYPES', 'ACCOUNTS', 'CARDS',
                            'TRANSACTIONTYPES', 'TRANSACTIONS', 'LOANS', 'LOANPAYMENTS') AS known
      FROM sec),
per_file AS (
  SELECT feed_file, count(*) AS sections, count(*) FILTER (WHERE known) AS registered_sections,
         coalesce(sum(data_lines) FILTER (WHERE known AND kept), 0) AS rows_loaded,
         count(*) FILTER (WHERE footer_count IS NULL) AS footers_missing,
         count(*) FILTER (WHERE footer_count IS NOT NULL AND footer_count <> data_lines) AS footers_mismatched,
         coalesce(list_sort(list(DISTINCT table_name) FILTER (WHERE NOT known)), []) AS unregistered_tables
  FROM f GROUP BY feed_file),
sizes AS (SELECT feed_file, count(*) AS lines FROM feed_lines GROUP BY feed_file)
SELECT z.feed_file, CAST(regexp_extract(z.feed_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS feed_date, z.lines,
       coalesce(p.sections, 0) AS sections, coalesce(p.registered_sections, 0) AS registered_sections,
       coalesce(p.rows_loaded, 0) AS rows_loaded, coalesce(p.footers_missing, 0) AS footers_missing,
       coalesce(p.footers_mismatched, 0) AS footers_mismatched, coalesce(p.unregistered_tables, []) AS unregistered_tables
FROM sizes z LEFT JOIN per_file p ON p.feed_file = z.feed_file
