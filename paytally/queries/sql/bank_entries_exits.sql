-- uses: bank_rows
WITH listed AS (
    SELECT network_id, report_month, bank_name,
           dense_rank() OVER (PARTITION BY network_id ORDER BY report_month) AS issue,
           report_month = min(report_month) OVER (PARTITION BY network_id, bank_name) AS is_new
    FROM bank_rows),
present AS (
    SELECT l.network_id, l.report_month, l.issue, count(*) AS banks,
           count(*) FILTER (l.is_new) AS entered,
           count(*) FILTER (NOT l.is_new AND p.issue IS NULL) AS returned
    FROM listed l
    LEFT JOIN listed p
      ON p.network_id = l.network_id AND p.bank_name = l.bank_name AND p.issue = l.issue - 1
    GROUP BY ALL),
gone AS (
    SELECT l.network_id, l.issue + 1 AS issue, count(*) AS dropped
    FROM listed l
    ANTI JOIN listed n
      ON n.network_id = l.network_id AND n.bank_name = l.bank_name AND n.issue = l.issue + 1
    GROUP BY ALL)
SELECT network_id, report_month, banks, entered, returned, coalesce(dropped, 0) AS dropped
FROM present LEFT JOIN gone USING (network_id, issue)
