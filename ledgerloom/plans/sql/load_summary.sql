-- Rows per target table of the typed load and its first five raw lines in file order.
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
t AS (SELECT c.*, substr(h.line, 5) AS table_name FROM c JOIN m h ON h.feed_file = c.feed_file AND h.line_no = c.hdr_line),
k AS (SELECT *, hdr_line = max(hdr_line) OVER (PARTITION BY feed_file, table_name) AS kept FROM t)
SELECT 'bronze_' || lower(table_name) AS target_table, count(*) AS row_count,
       list_slice(list(line ORDER BY feed_file, line_no), 1, 5) AS first_rows
FROM k
WHERE kept AND NOT is_hdr AND NOT is_ftr AND line_no > column_line AND NOT regexp_matches(line, '^\s*$')
  AND table_name IN ('BRANCHES', 'EMPLOYEES', 'CUSTOMERS', 'ACCOUNTTYPES', 'ACCOUNTS', 'CARDS',
                     'TRANSACTIONTYPES', 'TRANSACTIONS', 'LOANS', 'LOANPAYMENTS')
GROUP BY 1
