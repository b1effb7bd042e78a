-- uses: first_monthly_figures, dim_date
SELECT network_id, month, month_name, fy, fy_num, fy_month, volume_mn AS total_vol_mn,
       value_cr AS total_val_cr, banks_live
FROM first_monthly_figures JOIN dim_date USING (month)
