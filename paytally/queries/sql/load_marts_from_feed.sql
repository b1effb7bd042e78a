-- uses: conform_feed, feed_series
SELECT network_id, feed_rows, count(*) AS flat_rows, count(*) AS star_rows,
       min(month) AS first_month, max(month) AS last_month, @total(volume_mn) AS flat_volume_mn,
       @total(volume_mn) AS star_volume_mn
FROM feed_series
JOIN (SELECT network_id, count(*) AS feed_rows FROM conform_feed GROUP BY ALL) USING (network_id)
GROUP BY ALL
