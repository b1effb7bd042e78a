-- Every text in a sheet, report table or feed with each form that reads it, and the date read.
-- uses: month_forms, feed_fields
WITH texts AS (
    SELECT cell, lower(@strip(cell)) AS text,
           regexp_full_match(text, '\d{4}-\d{2}-\d{2}') AS is_iso
    FROM (SELECT unnest(cells) AS cell FROM sheet_rows
          UNION SELECT unnest(flatten(flatten(tables))) FROM report_pages
          UNION SELECT field FROM feed_fields)
    WHERE regexp_matches(cell, '[-/ ]\d')),
readings AS (
    SELECT cell, turn, form, is_iso, CAST(CASE
        WHEN is_iso THEN try_strptime(text, '%Y-%m-%d')
        WHEN turn <= 4 THEN try_strptime(text[:3] || text[-4:], '%b%Y')
        WHEN turn <= 6 THEN try_strptime(text[:3] || text[-2:], '%b%y')
        WHEN turn <= 8 THEN try_strptime(text, ['%m/%Y', '%Y-%m'])
        ELSE try_strptime(text, '%d-%m-%Y') END AS DATE) AS day
    FROM texts JOIN month_forms ON is_iso OR regexp_full_match(text, shape))
SELECT *, @first_day(day) AS month FROM readings WHERE year(day) > 0
