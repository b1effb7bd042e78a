WITH delivered AS (
    SELECT DISTINCT network_id, @first_day(month) AS month, received_at, row_id, banks_live,
           @finite(volume_mn) AS volume_mn, @finite(value_cr) AS value_cr
    FROM monthly_figures m WHERE m.month IS NOT NULL),
changes AS (
    SELECT * FROM delivered
    WINDOW w AS (PARTITION BY network_id, month ORDER BY received_at, row_id)
    QUALIFY row_number() OVER w = 1
         OR banks_live IS DISTINCT FROM lag(banks_live) OVER w
         OR volume_mn IS DISTINCT FROM lag(volume_mn) OVER w
         OR value_cr IS DISTINCT FROM lag(value_cr) OVER w)
SELECT network_id, month, CAST(row_number() OVER v AS INTEGER) AS version, banks_live, volume_mn,
       value_cr, received_at AS valid_from, lead(received_at) OVER v AS valid_to,
       lead(row_id) OVER v IS NULL AS is_current
FROM changes
WINDOW v AS (PARTITION BY network_id, month ORDER BY received_at, row_id)
