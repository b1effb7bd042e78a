-- uses: sheet_headers, header_columns
SELECT profile, network_id, path, sheet_idx, header_row, CASE
    WHEN is_damaged THEN 'unreadable'
    WHEN sheet_idx IS NULL THEN 'no_sheet'
    WHEN header_row IS NULL THEN 'no_header'
    WHEN NOT EXISTS (
        SELECT 1 FROM header_columns c
        WHERE (c.profile, c.network_id, c.path) = (h.profile, h.network_id, h.path)
          AND column_name = if(c.profile LIKE 'bank%', 'bank_name', 'month'))
        THEN 'no_key_column' END AS problem
FROM sheet_headers h
