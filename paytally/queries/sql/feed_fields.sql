-- uses: feed_records
SELECT network_id, path, record_no, col_idx, header, fields[col_idx + 1] AS field
FROM feed_records
JOIN (SELECT network_id, path, unnest(fields) AS header,
             CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS col_idx
      FROM feed_records WHERE record_no = 0) USING (network_id, path)
WHERE record_no > 0
