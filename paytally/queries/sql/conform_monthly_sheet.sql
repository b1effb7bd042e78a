-- uses: named_cells, month_readings
SELECT DISTINCT network_id, path, row_idx, month, @int(@number(n.cell['banks_live'])) AS banks_live,
       @number(n.cell['volume_mn']) AS volume_mn, @number(n.cell['value_cr']) AS value_cr,
       @number(n.cell['p2p_vol_mn']) AS p2p_vol_mn, @number(n.cell['p2p_val_cr']) AS p2p_val_cr,
       @number(n.cell['p2m_vol_mn']) AS p2m_vol_mn, @number(n.cell['p2m_val_cr']) AS p2m_val_cr
FROM named_cells n JOIN month_readings r ON r.cell = n.cell['month']
WHERE profile = 'monthly' AND form IN ('Apr-23', 'April 2023')
