-- uses: conform_reports
SELECT network_id, @fy(month) AS fy, @fy_num(month) AS fy_num, count(*) AS months,
       @total(volume_mn) AS total_vol_mn, @total(value_cr) AS total_val_cr,
       max(banks_live) AS peak_banks_live
FROM conform_reports
GROUP BY ALL
