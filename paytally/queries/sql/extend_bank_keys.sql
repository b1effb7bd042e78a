-- uses: flow_rows
SELECT bank_id, bank_name, false AS is_new FROM stored_banks
UNION ALL
SELECT (SELECT coalesce(max(bank_id), 0) FROM stored_banks)
           + row_number() OVER (ORDER BY bank_name),
       bank_name, true
FROM (SELECT bank_name FROM flow_rows EXCEPT SELECT bank_name FROM stored_banks)
