-- Each row below a header as a map from column name to text.
-- uses: promote_header, header_columns
SELECT profile, network_id, path, row_idx,
       map_from_entries(list((column_name, cells[place]))) AS cell
FROM promote_header
JOIN (SELECT profile, network_id, path, column_name, min(place) AS place
      FROM header_columns WHERE column_name IS NOT NULL GROUP BY ALL)
     USING (profile, network_id, path)
GROUP BY ALL
