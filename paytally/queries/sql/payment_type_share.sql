-- uses: payment_type_split
SELECT *, 100 * volume_mn / nullif(sum(volume_mn) OVER w, 0) AS volume_share_pct,
       100 * value_cr / nullif(sum(value_cr) OVER w, 0) AS value_share_pct
FROM payment_type_split
WHERE type_name <> 'Total'
WINDOW w AS (PARTITION BY network_id, month)
