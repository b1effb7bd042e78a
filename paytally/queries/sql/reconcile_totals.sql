-- uses: first_monthly_figures, bank_rows
SELECT network_id, month, s.volume_mn, count(bank_name) AS banks,
       @total(b.volume_mn) AS bank_volume_mn,
       100 * @total(b.volume_mn) / nullif(s.volume_mn, 0) AS bank_coverage_pct,
       100 * (p2p_vol_mn + p2m_vol_mn) / nullif(s.volume_mn, 0) AS split_coverage_pct
FROM first_monthly_figures s
FULL JOIN (SELECT *, report_month AS month FROM bank_rows) b USING (network_id, month)
GROUP BY network_id, month, s.volume_mn, p2p_vol_mn, p2m_vol_mn
