-- uses: conform_monthly_sheet
SELECT * FROM conform_monthly_sheet
QUALIFY row_number() OVER (PARTITION BY network_id, month ORDER BY path, row_idx) = 1
