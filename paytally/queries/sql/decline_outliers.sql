-- uses: bank_rows
WITH rated AS (SELECT *, @exact(td_pct) AS rate FROM bank_rows WHERE td_pct IS NOT NULL),
centres AS (
    SELECT network_id, bank_name, median(rate) AS centre FROM rated
    GROUP BY ALL HAVING count(*) >= 12),
spreads AS (
    SELECT network_id, bank_name, centre, median(abs(rate - centre)) AS spread
    FROM rated JOIN centres USING (network_id, bank_name) GROUP BY ALL)
SELECT network_id, bank_name, report_month, td_pct, CAST(centre AS DOUBLE) AS median_td_pct,
       CAST(spread AS DOUBLE) AS mad
FROM rated JOIN spreads USING (network_id, bank_name)
WHERE spread > 0 AND rate - centre > 5 * spread
