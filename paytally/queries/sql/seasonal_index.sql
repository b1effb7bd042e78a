-- uses: first_monthly_figures
WITH positive AS (SELECT *, @month_no(month) AS t FROM first_monthly_figures WHERE volume_mn > 0),
ratios AS (
    SELECT s.network_id, s.month,
           s.volume_mn / (sum(n.volume_mn / if(abs(n.t - s.t) = 6, 2, 1)) / 12) AS ratio
    FROM positive s JOIN positive n ON n.network_id = s.network_id AND abs(n.t - s.t) <= 6
    GROUP BY s.network_id, s.month, s.volume_mn
    HAVING count(*) = 13)
SELECT network_id, CAST(month(month) AS INTEGER) AS month_num, count(*) AS years,
       100 * avg(ratio) AS seasonal_index
FROM ratios GROUP BY ALL
