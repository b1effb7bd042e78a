-- uses: bank_rows
WITH ranked AS (
    SELECT network_id, report_month, bank_name, volume_mn,
           100 * volume_mn / nullif(sum(@exact(volume_mn)) OVER w, 0) AS share_pct,
           CAST(rank() OVER (w ORDER BY volume_mn DESC NULLS LAST) AS INTEGER) AS rank
    FROM bank_rows
    WINDOW w AS (PARTITION BY network_id, report_month))
SELECT r.*, p.rank - r.rank AS places_gained
FROM ranked r
LEFT JOIN ranked p ON p.network_id = r.network_id AND p.bank_name = r.bank_name
                  AND @month_no(p.report_month) = @month_no(r.report_month) - 1
