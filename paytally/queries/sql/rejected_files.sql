-- uses: select_sheet, select_input_files, yearly_rows, conform_bank_quality, conform_monthly_sheet
SELECT network_id, path, role, coalesce(problem, 'no_rows') AS reason, input_rows
FROM select_sheet
JOIN select_input_files USING (network_id, path)
JOIN (SELECT network_id, path, count(*) AS input_rows FROM sheet_rows GROUP BY ALL)
     USING (network_id, path)
ANTI JOIN (SELECT network_id, path FROM yearly_rows
           UNION SELECT network_id, path FROM conform_bank_quality
           UNION SELECT network_id, path FROM conform_monthly_sheet) USING (network_id, path)
WHERE profile <> 'bank_flows'
