-- uses: feed_fields, feed_source_gate, month_readings
WITH named AS (
    SELECT network_id, record_no, col_idx, field, CASE
        WHEN regexp_matches(lower(header), 'month|date') THEN 'month'
        WHEN @has(header, 'bank') AND regexp_matches(lower(header), 'live|count|number')
            THEN 'banks'
        WHEN regexp_matches(lower(header), 'volume|no\.|count')
             AND NOT regexp_matches(lower(header), 'value|bank') THEN 'volume'
        WHEN regexp_matches(lower(header), 'value|amount|crore') THEN 'value' END AS name
    FROM feed_fields JOIN feed_source_gate USING (network_id, path)
    WHERE chosen
    QUALIFY col_idx = min(col_idx) OVER (PARTITION BY network_id, name)),
records AS (
    SELECT network_id, record_no, max(field) FILTER (name = 'month') AS cell,
           max(replace(field, '₹', '')) FILTER (name = 'banks') AS banks,
           max(replace(field, '₹', '')) FILTER (name = 'volume') AS volume,
           max(replace(field, '₹', '')) FILTER (name = 'value') AS amount
    FROM named GROUP BY ALL),
readings AS (
    SELECT *, list_position(
        ['Apr-23', 'April 2023', '2023-04', '04/2023', 'Apr 2023', '28-04-2023'], form
    ) AS preference
    FROM (SELECT *, count(*) OVER (PARTITION BY network_id) AS labels
          FROM records WHERE @strip(cell) <> '')
    JOIN month_readings USING (cell)
    QUALIFY count(*) OVER (PARTITION BY network_id, form) = labels)
SELECT network_id, record_no, if(form = '28-04-2023', day, readings.month) AS month,
       @int(@number(banks)) AS banks_live, @number(volume) AS volume_mn, @number(amount) AS value_cr
FROM readings
QUALIFY preference = min(preference) OVER (PARTITION BY network_id)
