-- uses: unpivot_payment_types
SELECT * EXCLUDE (banks_live) FROM unpivot_payment_types
