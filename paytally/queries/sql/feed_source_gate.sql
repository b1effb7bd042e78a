-- uses: feed_records
WITH counted AS (
    SELECT network_id, path, is_primary, fetched_at,
           CASE WHEN len(string_split(content, '"')) % 2 = 1 THEN coalesce(records, 0) END
               AS data_rows,
           coalesce(records >= 10, false) AS passed
    FROM feed_files
    LEFT JOIN (SELECT network_id, path, count(*) - 1 AS records FROM feed_records GROUP BY ALL)
         USING (network_id, path))
SELECT network_id, path, is_primary, data_rows, passed,
       (passed OR NOT is_primary) AND row_number() OVER (
           PARTITION BY network_id
           ORDER BY (is_primary AND passed) DESC, is_primary, fetched_at DESC, path) = 1 AS chosen
FROM counted
