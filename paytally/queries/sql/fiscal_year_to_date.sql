-- uses: first_monthly_figures
WITH running AS (
    SELECT s.network_id, s.month, @fy_num(s.month) AS fy_num, count(*) AS ytd_months,
           @total(e.volume_mn) AS ytd_vol_mn, @total(e.value_cr) AS ytd_val_cr
    FROM first_monthly_figures s
    JOIN first_monthly_figures e
      ON e.network_id = s.network_id AND @fy_num(e.month) = @fy_num(s.month) AND e.month <= s.month
    GROUP BY ALL)
SELECT r.*, p.ytd_vol_mn AS prior_ytd_vol_mn,
       100 * r.ytd_vol_mn / nullif(p.ytd_vol_mn, 0) AS ytd_index
FROM running r
LEFT JOIN running p ON p.network_id = r.network_id AND @month_no(p.month) = @month_no(r.month) - 12
