-- The chosen sheet and header row of each file under each profile of its role.
-- uses: select_input_files
WITH claimed AS (
    SELECT *, lower(array_to_string(cells, ' ')) AS line
    FROM sheet_rows
    JOIN select_input_files USING (network_id, path)
    JOIN (VALUES ('yearly', 'yearly', NULL),
                 ('bank_quality', 'bank', 'member|bank|remitter|beneficiary|performance'),
                 ('monthly', 'combined', 'month|statistics'),
                 ('bank_flows', 'combined', 'bank|performance|remitter|beneficiary'))
         AS p(profile, role, sheet_words) USING (role)),
sheets AS (
    SELECT profile, network_id, path, count(*) AS input_rows, count(error) > 0 AS is_damaged,
           coalesce(min(sheet_idx) FILTER (regexp_matches(lower(sheet_name), sheet_words)),
                    min(sheet_idx) FILTER (role <> 'combined')) AS sheet_idx
    FROM claimed GROUP BY ALL),
headers AS (
    SELECT profile, network_id, path, sheet_idx, row_idx AS header_row, cells AS header
    FROM claimed
    WHERE profile = 'yearly'
       OR len(list_filter(cells, lambda c: @strip(c) <> '')) >= 2 AND CASE profile
          WHEN 'bank_quality' THEN contains(line, 'bank') AND contains(line, 'volume')
          WHEN 'monthly' THEN regexp_matches(line, 'month|volume|transaction|value')
          ELSE contains(line, 'bank') AND regexp_matches(line, 'remitter|beneficiary') END
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY profile, network_id, path, sheet_idx))
SELECT * FROM sheets LEFT JOIN headers USING (profile, network_id, path, sheet_idx)
