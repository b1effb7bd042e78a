-- uses: report_table_rows, report_text_rows
SELECT network_id, month, banks_live, volume_mn, value_cr, path, page_no, origin
FROM (SELECT *, 'table' AS origin FROM report_table_rows
      UNION ALL BY NAME SELECT *, 'text' AS origin FROM report_text_rows)
WHERE ends_with(path, '.pdf')
QUALIFY row_number() OVER (
    PARTITION BY network_id, month ORDER BY path, page_no, table_idx, row_idx, match_no) = 1
