-- The records of the readable feeds as lists of unquoted fields; the header is record 0.
SELECT network_id, path, record_no,
       list_transform(regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
                      lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''))
           AS fields
FROM (
    SELECT network_id, path, unnest(records) AS record,
           CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_no
    FROM (SELECT *, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''),
                                       '(?:"[^"]*"|[^"\r\n])+') AS records
          FROM feed_files WHERE len(string_split(content, '"')) % 2 = 1))
