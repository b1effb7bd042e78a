-- uses: parse_numbers, month_readings
SELECT cell, occurrences, arg_min(if(is_iso, 'iso', form), turn) AS form, month
FROM parse_numbers JOIN month_readings USING (cell)
GROUP BY cell, occurrences, month
