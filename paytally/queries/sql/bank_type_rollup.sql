-- uses: bank_rows, typed_banks
SELECT ['year_type', 'year', 'type', 'all'][1 + grouping(fy_num, bank_type)] AS level,
       fy_num, bank_type, count(*) AS bank_rows, count(DISTINCT bank_name) AS banks,
       @total(volume_mn) AS volume_mn
FROM (SELECT *, @fy_num(report_month) AS fy_num FROM bank_rows JOIN typed_banks USING (bank_name))
GROUP BY CUBE (fy_num, bank_type)
