-- uses: conform_yearly_files, conform_bank_quality
WITH banks AS (
    SELECT network_id, count(*) AS bank_rows, count(*) FILTER (is_latest) AS latest_banks,
           @total(volume_mn) AS bank_volume_mn
    FROM (SELECT *, report_month = max(report_month) OVER (PARTITION BY network_id) AS is_latest
          FROM conform_bank_quality
          QUALIFY row_number() OVER (
              PARTITION BY network_id, report_month, bank_name ORDER BY path, row_idx) = 1)
    GROUP BY ALL)
SELECT network_id, count(*) AS monthly_rows, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT fy) AS fiscal_years, coalesce(max(bank_rows), 0) AS bank_rows,
       coalesce(max(latest_banks), 0) AS latest_banks, @total(volume_mn) AS volume_mn,
       max(bank_volume_mn) AS bank_volume_mn
FROM conform_yearly_files LEFT JOIN banks USING (network_id)
GROUP BY network_id
