-- uses: first_monthly_figures
SELECT network_id, month, strftime(month, '%b') AS month_name, @fy(month) AS fy,
       @fy_month(month) AS fy_month, volume_mn, value_cr,
       @rounded(100 * (volume - back_1), back_1, 10) AS mom_growth_pct,
       @rounded(100 * (volume - back_12), back_12, 10) AS yoy_growth_pct,
       @rounded(recent_sum, recent_count, 100) AS vol_3m_avg
FROM (
    SELECT *, lag(volume, 1) OVER w AS back_1, lag(volume, 12) OVER w AS back_12,
           sum(volume) OVER (w ROWS 2 PRECEDING) AS recent_sum,
           count(volume) OVER (w ROWS 2 PRECEDING) AS recent_count
    FROM (SELECT *, @exact(volume_mn) AS volume FROM first_monthly_figures)
    WINDOW w AS (PARTITION BY network_id ORDER BY month))
ORDER BY network_id, month
