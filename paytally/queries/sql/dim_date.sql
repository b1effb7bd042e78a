-- uses: first_monthly_figures
SELECT row_number() OVER (ORDER BY month) AS date_id, month, strftime(month, '%b') AS month_name,
       CAST(month(month) AS INTEGER) AS month_num, CAST(quarter(month) AS INTEGER) AS quarter,
       CAST(year(month) AS INTEGER) AS year, @fy(month) AS fy, @fy_num(month) AS fy_num,
       @fy_month(month) AS fy_month
FROM (SELECT DISTINCT month FROM first_monthly_figures)
