-- uses: named_bank_deliveries
WITH keyed AS (
    SELECT bank_name,
           trim(regexp_replace(regexp_replace(
               regexp_replace(' ' || lower(bank_name) || ' ', '[^\pL\pM\p{Nd}]+', ' ', 'g'),
               '^ the ', ' '), ' ((ltd|limited) )+$', '')) AS name_key,
           count(DISTINCT row_id) AS name_rows
    FROM named_bank_deliveries GROUP BY bank_name)
SELECT *, first_value(bank_name) OVER (w ORDER BY name_rows DESC, bank_name) AS preferred_name
FROM keyed
WHERE name_key <> ''
WINDOW w AS (PARTITION BY name_key)
QUALIFY count(*) OVER w > 1
