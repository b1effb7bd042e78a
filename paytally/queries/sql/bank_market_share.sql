-- uses: latest_bank_rows
SELECT network_id, bank_name, volume_mn, approved_pct, bd_pct, td_pct, reversal_success_pct,
       @rounded(100 * @exact(volume_mn), sum(@exact(volume_mn)) OVER w, 100) AS vol_share_pct,
       CAST(rank() OVER (w ORDER BY volume_mn DESC NULLS LAST) AS INTEGER) AS rank
FROM latest_bank_rows
WINDOW w AS (PARTITION BY network_id)
