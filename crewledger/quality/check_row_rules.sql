SELECT 'work_in_order' AS check_name, line_id AS row_id FROM invoice_lines
WHERE NOT is_special AND work_end < work_start
UNION ALL SELECT 'units_range', line_id FROM invoice_lines WHERE units < 0 OR units > 1000
UNION ALL SELECT 'dollar_range', line_id FROM invoice_lines WHERE dollar_amount <= 0 OR dollar_amount >= 140
UNION ALL SELECT 'paid_as_authorized', invoice_id FROM invoices
          WHERE invoice_status = 'PAID' AND amount_paid != amount_authorized
UNION ALL SELECT 'paid_minimum', invoice_id FROM invoices WHERE amount_paid < 0
