-- uses: conform_yearly_files, conform_monthly_sheet, conform_reports, conform_feed
SELECT source, network_id, @first_day(month) AS month, banks_live, volume_mn, value_cr,
       p2p_vol_mn, p2p_val_cr, p2m_vol_mn, p2m_val_cr
FROM (SELECT 'yearly' AS source, * FROM conform_yearly_files
      UNION ALL BY NAME SELECT 'combined' AS source, * FROM conform_monthly_sheet
      UNION ALL BY NAME SELECT 'report' AS source, * FROM conform_reports
      UNION ALL BY NAME SELECT 'feed' AS source, * FROM conform_feed)
