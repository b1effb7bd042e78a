SELECT CAST(id AS BIGINT) AS ptype_id, type_name, category
FROM (VALUES (1, 'P2P', 'retail'), (2, 'P2M', 'merchant'), (3, 'Lite', 'merchant'),
             (4, '123PAY', 'retail'), (5, 'Total', 'others')) AS t(id, type_name, category)
