WITH launches AS (
    SELECT network_id, lower(@strip(country)) AS place, go_live_date,
           coalesce(nullif(lower(@strip(status)), ''), 'unknown') AS state
    FROM go_live
    WHERE @strip(country) <> '' AND go_live_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY network_id, place ORDER BY go_live_date, state) = 1),
years AS (
    SELECT network_id, state AS status, CAST(year(go_live_date) AS INTEGER) AS year,
           count(*) AS countries
    FROM launches GROUP BY ALL)
SELECT *, CAST(sum(countries) OVER (PARTITION BY network_id, status ORDER BY year) AS BIGINT)
              AS running_countries
FROM years
