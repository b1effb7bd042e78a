WITH found AS (
    SELECT network_id, path, page_no, regexp_extract_all(
        regexp_replace(text, @space() || '+', ' ', 'g'),
        '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[-–](\d\d){1,2}'
            || ' [\d,]+( [\d,]+(\.\d*)?){2}'
    ) AS records
    FROM report_pages WHERE coalesce(len(tables), 0) = 0),
fields AS (
    SELECT network_id, path, page_no, CAST(generate_subscripts(records, 1) AS INTEGER) AS match_no,
           string_split_regex(unnest(records), '[-– ]') AS f
    FROM found)
SELECT network_id, path, page_no, match_no,
       CAST(if(length(f[2]) = 2, try_strptime(f[1] || f[2], '%b%y'),
               try_strptime(f[1] || f[2], '%b%Y')) AS DATE) AS month,
       @int(@number(f[3])) AS banks_live, @number(f[4]) AS volume_mn, @number(f[5]) AS value_cr
FROM fields
