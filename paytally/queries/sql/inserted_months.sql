-- The monthly table after a backfill, without its generated id.
-- uses: first_monthly_figures, dim_date
SELECT network_id, month, month_name, quarter, year, fy, fy_num, fy_month, banks_live, volume_mn,
       value_cr, if(first_at < TIMESTAMPTZ '2025-01-01 00:00:00+00', 1, 2) AS batch
FROM first_monthly_figures
JOIN dim_date USING (month)
JOIN (SELECT network_id, @first_day(month) AS month, min(received_at) AS first_at
      FROM monthly_figures GROUP BY ALL) USING (network_id, month)
