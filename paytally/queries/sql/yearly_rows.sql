-- The rows of yearly files that their file's vote reads, repeats included.
-- uses: named_cells, month_format_vote, month_readings
SELECT DISTINCT network_id, path, row_idx, month, @int(@number(n.cell['banks_live'])) AS banks_live,
       @number(n.cell['volume_mn']) AS volume_mn, @number(n.cell['value_cr']) AS value_cr
FROM named_cells n
JOIN month_format_vote USING (network_id, path)
JOIN month_readings r ON r.cell = n.cell['month']
WHERE form = file_form OR file_form = 'any' AND turn <= 8
