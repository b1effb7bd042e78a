-- uses: feed_fields, feed_source_gate, conform_feed
WITH networks AS (
    SELECT network_id, count(*) AS files, max(path) FILTER (chosen) AS path,
           max(data_rows) FILTER (chosen) AS data_rows
    FROM feed_source_gate ANTI JOIN conform_feed USING (network_id) GROUP BY ALL),
month_cells AS (
    SELECT network_id, path, field FROM feed_fields
    WHERE regexp_matches(lower(header), 'month|date')
    QUALIFY col_idx = min(col_idx) OVER (PARTITION BY network_id, path))
SELECT network_id, files, path, data_rows, CASE
    WHEN path IS NULL THEN 'no_source'
    WHEN data_rows IS NULL THEN 'unreadable'
    WHEN data_rows = 0 THEN 'no_rows'
    WHEN labels IS NULL THEN 'no_month_column'
    WHEN labels = 0 THEN 'no_labels'
    ELSE 'no_month_form' END AS reason
FROM networks
LEFT JOIN (SELECT network_id, path, count(*) FILTER (@strip(field) <> '') AS labels
           FROM month_cells GROUP BY ALL) USING (network_id, path)
