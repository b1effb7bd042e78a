-- uses: sheet_headers, promote_header
SELECT profile,
       coalesce(array_to_string(
           list_transform(h.header, lambda c: coalesce(lower(@strip(c)), '')), '|'), '') AS layout,
       count(DISTINCT (network_id, path)) AS files, count(DISTINCT network_id) AS networks,
       count(row_idx) AS data_rows
FROM sheet_headers h LEFT JOIN promote_header USING (profile, network_id, path)
WHERE NOT is_damaged AND header_row IS NOT NULL
GROUP BY ALL
