-- The spelling of each month form. A date cell, spelt as an ISO date, fits all of them.
WITH names AS (
    SELECT '(january|february|march|april|may|june|july|august|september|october|november|december)'
               AS long_name,
           '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)' AS short_name)
SELECT turn, form, replace(replace(shape, 'LONG', long_name), 'SHORT', short_name) AS shape
FROM names, (VALUES
    (1, 'April-2023', 'LONG-\d{4}'),
    (2, 'Apr-2023', 'SHORT-\d{4}'),
    (3, 'April 2023', 'LONG \d{4}'),
    (4, 'Apr 2023', 'SHORT \d{4}'),
    (5, 'April-23', 'LONG-\d{2}'),
    (6, 'Apr-23', 'SHORT-\d{2}'),
    (7, '04/2023', '\d{1,2}/\d{4}'),
    (8, '2023-04', '\d{4}-\d{1,2}'),
    (9, '28-04-2023', '\d{1,2}-\d{1,2}-\d{4}')) AS t(turn, form, shape)
