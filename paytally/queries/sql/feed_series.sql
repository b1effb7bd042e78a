-- uses: conform_feed
SELECT network_id, @first_day(f.month) AS month, volume_mn
FROM conform_feed f
QUALIFY record_no = min(record_no) OVER (PARTITION BY network_id, @first_day(f.month))
