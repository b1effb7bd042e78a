-- uses: first_monthly_figures
SELECT network_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS first_missing,
       CAST(next_month - INTERVAL 1 MONTH AS DATE) AS last_missing,
       CAST(date_diff('month', month, next_month) - 1 AS INTEGER) AS months_missing
FROM (SELECT *, lead(month) OVER (PARTITION BY network_id ORDER BY month) AS next_month
      FROM first_monthly_figures)
WHERE date_diff('month', month, next_month) > 1
