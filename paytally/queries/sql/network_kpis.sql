-- uses: first_monthly_figures
SELECT network_id, count(*) AS months, max(month) AS latest_month,
       @total(volume_mn) AS total_vol_mn, @total(value_cr) AS total_val_cr,
       10 * @total(value_cr) / nullif(@total(volume_mn), 0) AS avg_ticket_inr,
       last(banks_live ORDER BY month) AS banks_live
FROM first_monthly_figures
GROUP BY network_id
