-- uses: header_columns
SELECT profile, header, column_name, count(*) AS cells,
       count(*) FILTER (column_name IS NOT NULL AND place > leftmost) AS shadowed_cells
FROM (SELECT *, min(place) OVER (PARTITION BY profile, network_id, path, column_name) AS leftmost
      FROM header_columns)
GROUP BY ALL
