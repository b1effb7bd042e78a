-- uses: yearly_rows
SELECT network_id, month, strftime(month, '%b') AS month_name,
       CAST(quarter(month) AS INTEGER) AS quarter, CAST(year(month) AS INTEGER) AS year,
       @fy(month) AS fy, @fy_num(month) AS fy_num, @fy_month(month) AS fy_month,
       banks_live, volume_mn, value_cr, path
FROM yearly_rows
QUALIFY row_number() OVER (PARTITION BY network_id, month ORDER BY path, row_idx) = 1
