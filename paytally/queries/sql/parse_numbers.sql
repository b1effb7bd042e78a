SELECT cell, count(*) AS occurrences, @number(cell) AS number, @bigint(@number(cell)) AS whole,
       @number(replace(cell, '%', '')) AS percent_number,
       @number(replace(cell, '₹', '')) AS rupee_number
FROM (SELECT unnest(cells) AS cell FROM sheet_rows)
WHERE cell IS NOT NULL
GROUP BY cell
