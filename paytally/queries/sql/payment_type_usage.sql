-- uses: payment_types, unpivot_payment_types
SELECT ptype_id, type_name, category, count(month) AS facts, count(DISTINCT network_id) AS networks
FROM payment_types LEFT JOIN unpivot_payment_types USING (type_name)
GROUP BY ALL
