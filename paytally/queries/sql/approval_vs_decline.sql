-- uses: bank_rows
SELECT network_id, bank_name, count(*) AS months, sum(weight) AS volume_mn,
       sum(weight * b.approved_pct) / sum(weight) FILTER (b.approved_pct IS NOT NULL)
           AS approved_pct,
       sum(weight * b.bd_pct) / sum(weight) FILTER (b.bd_pct IS NOT NULL) AS bd_pct
FROM (SELECT *, CASE WHEN volume_mn > 0 THEN volume_mn END AS weight FROM bank_rows) b
GROUP BY ALL
