-- uses: sheet_headers
SELECT profile, network_id, path, row_idx, header, cells
FROM sheet_headers JOIN sheet_rows USING (network_id, path, sheet_idx)
WHERE NOT is_damaged AND row_idx > header_row AND list_count(cells) > 0
