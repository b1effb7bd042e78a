-- uses: named_cells, select_input_files
SELECT network_id, path, row_idx, report_month, @strip(cell['bank_name']) AS bank_name,
       @number(replace(cell['volume_mn'], '%', '')) AS volume_mn,
       @number(replace(cell['approved_pct'], '%', '')) AS approved_pct,
       @number(replace(cell['bd_pct'], '%', '')) AS bd_pct,
       @number(replace(cell['td_pct'], '%', '')) AS td_pct,
       @number(replace(cell['reversal_count_mn'], '%', '')) AS reversal_count_mn,
       @number(replace(cell['reversal_success_pct'], '%', '')) AS reversal_success_pct
FROM named_cells JOIN select_input_files USING (network_id, path)
WHERE profile = 'bank_quality' AND length(@strip(cell['bank_name'])) > 2
