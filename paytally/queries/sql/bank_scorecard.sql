-- uses: bank_rows, flow_rows
SELECT network_id, bank_name, @fy_num(coalesce(report_month, month)) AS fy_num,
       count(report_month) AS quality_months, count(month) AS flow_months,
       @total(r.volume_mn) AS volume_mn,
       sum(r.td_pct * r.volume_mn) FILTER (r.volume_mn > 0)
           / sum(r.volume_mn) FILTER (r.volume_mn > 0 AND r.td_pct IS NOT NULL) AS td_pct,
       @total(r.remitter_val_cr) AS remitter_val_cr, @total(r.ben_val_cr) AS ben_val_cr,
       @total(r.ben_val_cr) / nullif(@total(r.remitter_val_cr), 0) AS inflow_ratio
FROM (SELECT * FROM bank_rows
      UNION ALL BY NAME SELECT * FROM flow_rows WHERE length(bank_name) > 2) r
GROUP BY ALL
