SELECT 'invoices' AS source_table, invoice_id, NULL::BIGINT AS line_id, * EXCLUDE (invoice_id, invoice_events)
FROM invoices
UNION ALL BY NAME
SELECT 'invoice_lines' AS source_table, * EXCLUDE (description) REPLACE (units::BIGINT AS units) FROM invoice_lines
