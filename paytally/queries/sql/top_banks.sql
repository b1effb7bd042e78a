-- uses: latest_bank_rows
WITH placed AS (
    SELECT *, CAST(row_number() OVER by_size AS INTEGER) AS position,
           CAST(sum(@exact(volume_mn)) OVER by_size AS DOUBLE) AS so_far,
           nullif(CAST(sum(@exact(volume_mn)) OVER (PARTITION BY network_id) AS DOUBLE), 0) AS total
    FROM latest_bank_rows
    WHERE volume_mn IS NOT NULL
    WINDOW by_size AS (PARTITION BY network_id ORDER BY volume_mn DESC, bank_name))
SELECT network_id, position, report_month, bank_name, volume_mn,
       100 * volume_mn / total AS share_pct, 100 * so_far / total AS running_share_pct
FROM placed WHERE position <= 10
