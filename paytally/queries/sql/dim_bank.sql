-- uses: flow_rows, typed_banks
SELECT row_number() OVER (ORDER BY bank_name) AS bank_id, bank_name, bank_type, true AS is_active
FROM typed_banks SEMI JOIN flow_rows USING (bank_name)
