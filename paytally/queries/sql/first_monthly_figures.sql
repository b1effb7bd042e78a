-- The first delivery for each network and month.
SELECT network_id, @first_day(m.month) AS month, banks_live,
       @finite(volume_mn) AS volume_mn, @finite(value_cr) AS value_cr,
       @finite(p2p_vol_mn) AS p2p_vol_mn, @finite(p2p_val_cr) AS p2p_val_cr,
       @finite(p2m_vol_mn) AS p2m_vol_mn, @finite(p2m_val_cr) AS p2m_val_cr
FROM monthly_figures m
WHERE m.month IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY network_id, @first_day(m.month) ORDER BY received_at, row_id) = 1
