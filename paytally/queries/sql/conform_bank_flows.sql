-- uses: named_cells, month_readings
SELECT network_id, path, row_idx, month, @strip(n.cell['bank_name']) AS bank_name,
       @number(n.cell['remitter_vol']) AS remitter_vol,
       @number(n.cell['beneficiary_vol']) AS beneficiary_vol,
       @number(n.cell['remitter_val_cr']) AS remitter_val_cr,
       @number(n.cell['ben_val_cr']) AS ben_val_cr
FROM named_cells n JOIN month_readings r ON r.cell = n.cell['month']
WHERE profile = 'bank_flows' AND form = 'Apr-23' AND @strip(n.cell['bank_name']) <> ''
