-- uses: first_monthly_figures
SELECT s.network_id, s.month, s.volume_mn, s.value_cr,
       (s.volume_mn / nullif(b.volume_mn, 0) - 1) * 100 AS volume_yoy_pct,
       (s.value_cr / nullif(b.value_cr, 0) - 1) * 100 AS value_yoy_pct
FROM first_monthly_figures s
LEFT JOIN first_monthly_figures b
  ON b.network_id = s.network_id AND @month_no(b.month) = @month_no(s.month) - 12
