WITH files AS (
    SELECT DISTINCT network_id, path, CASE
        WHEN regexp_full_match(path, '[^/]*\.xlsx')
             AND NOT regexp_matches(lower(path), 'ecosystem|bank') THEN 'yearly'
        WHEN regexp_full_match(path, 'bank/[^/]*\.(xlsx|xls)') THEN 'bank'
        WHEN regexp_full_match(path, 'combined/[^/]*\.[xX][lL][sS][xX]?') THEN 'combined'
        ELSE 'ignored' END AS role,
        regexp_extract(lower(split_part(path, '/', -1)), '_([a-z]{3}|[0-9]{2})_[0-9]{4}') AS stamp
    FROM sheet_rows)
SELECT network_id, path, role,
       CAST(row_number() OVER (PARTITION BY network_id, role ORDER BY path) AS INTEGER) AS file_no,
       CASE WHEN role = 'bank' THEN CAST(try_strptime(stamp, ['_%b_%Y', '_%m_%Y']) AS DATE) END
           AS report_month
FROM files
