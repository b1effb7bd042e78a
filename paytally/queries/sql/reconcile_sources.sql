-- uses: conform_yearly_files, combined_series, conform_reports, feed_series
SELECT * EXCLUDE (volumes), CAST(list_count(volumes) AS INTEGER) AS sources,
       CASE WHEN list_count(volumes) < 2 THEN 'unchecked'
            WHEN list_unique(volumes) = 1 THEN 'agree' ELSE 'differ' END AS status
FROM (
    SELECT network_id, month, y.volume_mn AS yearly_mn, c.volume_mn AS combined_mn,
           r.volume_mn AS report_mn, f.volume_mn AS feed_mn,
           [y.volume_mn, c.volume_mn, r.volume_mn, f.volume_mn] AS volumes
    FROM conform_yearly_files y
    FULL JOIN combined_series c USING (network_id, month)
    FULL JOIN conform_reports r USING (network_id, month)
    FULL JOIN feed_series f USING (network_id, month))
