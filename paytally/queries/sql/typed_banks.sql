-- The type of every name in either bank table.
-- uses: bank_rows, flow_rows
SELECT bank_name, coalesce(known_banks.bank_type, CASE
    WHEN regexp_matches(lower(bank_name), 'payments bank|payment bank') THEN 'Payment Bank'
    WHEN regexp_matches(lower(bank_name), 'small finance|sfb') THEN 'SFB'
    WHEN regexp_matches(lower(bank_name), 'gramin|rrb|rural regional') THEN 'RRB'
    WHEN regexp_matches(lower(bank_name), 'co-operative|cooperative|co-op') THEN 'Co-op'
    WHEN regexp_matches(lower(bank_name),
        'state bank|bank of baroda|bank of india|central bank|punjab national|union bank|canara|'
        || 'uco|indian bank|indian overseas|maharashtra|allahabad|vijaya|dena') THEN 'PSU'
    ELSE 'Private' END) AS bank_type
FROM (SELECT bank_name FROM bank_rows UNION SELECT bank_name FROM flow_rows)
LEFT JOIN known_banks USING (bank_name)
