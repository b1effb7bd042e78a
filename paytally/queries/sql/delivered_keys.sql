-- The tidied key of each distinct row of the three delivery tables.
SELECT 'monthly_figures' AS table_name, row_id, network_id, @first_day(month) AS month,
       CAST(NULL AS VARCHAR) AS bank_name
FROM monthly_figures
UNION
SELECT 'bank_quality', row_id, network_id, @first_day(report_month), nullif(@strip(bank_name), '')
FROM bank_quality
UNION
SELECT 'bank_flows', row_id, network_id, @first_day(month), nullif(@strip(bank_name), '')
FROM bank_flows
