WITH delivered AS (
    SELECT @finite(remitter_vol) AS volume,
           CASE WHEN received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1
                WHEN received_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 2 ELSE 3 END AS sent_in
    FROM bank_flows)
SELECT batch, count(*) FILTER (sent_in = batch) AS appended_rows, count(sent_in) AS stored_rows,
       count(sent_in) - count(volume) AS null_volumes, @total(volume) AS remitter_sum
FROM (VALUES (1), (2), (3), (4)) AS t(batch) LEFT JOIN delivered ON sent_in <= batch
GROUP BY batch
