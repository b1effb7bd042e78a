-- uses: bank_rows
WITH breaches AS (SELECT *, @month_no(report_month) AS t FROM bank_rows WHERE td_pct > 1),
marked AS (
    SELECT *, lag(t) OVER (PARTITION BY network_id, bank_name ORDER BY t) IS DISTINCT FROM t - 1
                  AS opens
    FROM breaches),
runs AS (
    SELECT *, max(report_month) FILTER (opens)
                  OVER (PARTITION BY network_id, bank_name ORDER BY t) AS first_month
    FROM marked)
SELECT network_id, bank_name, first_month, max(report_month) AS last_month, count(*) AS months,
       max(td_pct) AS peak_td_pct, bool_or(report_month = latest) AS ongoing
FROM runs
JOIN (SELECT network_id, max(report_month) AS latest FROM bank_rows GROUP BY ALL) USING (network_id)
GROUP BY ALL
HAVING count(*) >= 3
