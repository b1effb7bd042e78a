-- uses: first_monthly_figures
SELECT network_id, @fy(month) AS fy, @fy_num(month) AS fy_num,
       @rounded(sum(@exact(volume_mn)), 1, 10) AS total_vol_mn,
       @rounded(sum(@exact(value_cr)), 1, 100) AS total_val_cr,
       @rounded(10 * sum(@exact(value_cr)), sum(@exact(volume_mn)), 1) AS avg_ticket_inr,
       max(banks_live) AS peak_banks_live
FROM first_monthly_figures
GROUP BY ALL
ORDER BY network_id, fy_num
