-- uses: named_cells, month_readings
WITH labelled AS (
    SELECT network_id, path, row_idx, n.cell['month'] AS cell
    FROM named_cells n WHERE profile = 'yearly' AND n.cell['month'] IS NOT NULL),
sizes AS (
    SELECT network_id, path, count(*) AS labels,
           sum(count(*)) OVER (PARTITION BY network_id) AS network_labels
    FROM labelled GROUP BY network_id, path),
tallies AS (
    SELECT network_id, path, coalesce(turn, 9) AS turn, coalesce(form, 'any') AS form,
           count(DISTINCT row_idx) AS parsed
    FROM labelled JOIN (SELECT * FROM month_readings WHERE turn <= 8) r USING (cell)
    GROUP BY GROUPING SETS ((network_id, path, r.turn, r.form), (network_id, path))),
by_file AS (
    SELECT network_id, path, arg_min(form, turn) AS form
    FROM tallies JOIN sizes USING (network_id, path)
    WHERE 10 * parsed > 7 * labels GROUP BY ALL),
by_network AS (
    SELECT network_id, arg_min(form, turn) AS form
    FROM (SELECT network_id, turn, form FROM tallies JOIN sizes USING (network_id, path)
          GROUP BY ALL HAVING 10 * sum(parsed) > 7 * max(network_labels))
    GROUP BY ALL),
votes AS (
    SELECT network_id, path, labels, coalesce(by_file.form, 'any') AS file_form,
           coalesce(by_network.form, 'any') AS network_form
    FROM sizes LEFT JOIN by_file USING (network_id, path) LEFT JOIN by_network USING (network_id))
SELECT network_id, path, labels,
       file_form, coalesce(max(parsed) FILTER (form = file_form), 0) AS file_parsed,
       network_form, coalesce(max(parsed) FILTER (form = network_form), 0) AS network_parsed
FROM votes LEFT JOIN tallies USING (network_id, path)
GROUP BY ALL
