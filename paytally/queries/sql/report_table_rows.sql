-- uses: month_readings
WITH lines AS (
    SELECT * FROM (
        SELECT network_id, path, page_no, table_idx, unnest(grid) AS cells,
               CAST(generate_subscripts(grid, 1) - 1 AS INTEGER) AS row_idx
        FROM (SELECT network_id, path, page_no, unnest(tables) AS grid,
                     CAST(generate_subscripts(tables, 1) - 1 AS INTEGER) AS table_idx
              FROM report_pages))
    WHERE list_count(cells) > 0),
body AS (
    SELECT *, list_transform(first_value(cells) OVER w, lambda h: CASE
        WHEN @has(h, 'month') THEN 'month'
        WHEN @has(h, 'bank') AND @has(h, 'live') THEN 'banks'
        WHEN @has(h, 'volume') OR @has(h, 'no. of') THEN 'volume'
        WHEN @has(h, 'value') OR @has(h, 'amount') THEN 'value' END) AS names
    FROM lines
    WINDOW w AS (PARTITION BY network_id, path, page_no, table_idx ORDER BY row_idx)
    QUALIFY row_number() OVER w > 1)
SELECT network_id, path, page_no, table_idx, row_idx, month,
       @int(@number(cells[list_position(names, 'banks')])) AS banks_live,
       @number(cells[list_position(names, 'volume')]) AS volume_mn,
       @number(cells[list_position(names, 'value')]) AS value_cr
FROM body JOIN month_readings ON cell = cells[list_position(names, 'month')]
WHERE form IN ('Apr-23', 'April 2023')
QUALIFY form = 'Apr-23'
     OR NOT bool_or(form = 'Apr-23') OVER (PARTITION BY network_id, path, page_no, table_idx)
