-- The transaction facts without their generated id.
-- uses: unpivot_payment_types, dim_date, payment_types
SELECT network_id, date_id, ptype_id, banks_live, volume_mn, value_cr
FROM unpivot_payment_types JOIN dim_date USING (month) JOIN payment_types USING (type_name)
