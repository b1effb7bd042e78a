-- uses: bank_rows
SELECT network_id, bank_name, report_month, volume_mn,
       (volume_mn / nullif(max(other) FILTER (back = 1), 0) - 1) * 100 AS mom_growth_pct,
       (volume_mn / nullif(max(other) FILTER (back = 12), 0) - 1) * 100 AS yoy_growth_pct,
       avg(other) FILTER (back BETWEEN 0 AND 2) AS vol_3m_avg
FROM (
    SELECT b.*, o.volume_mn AS other, @month_no(b.report_month) - @month_no(o.report_month) AS back
    FROM bank_rows b JOIN bank_rows o USING (network_id, bank_name))
GROUP BY network_id, bank_name, report_month, volume_mn
