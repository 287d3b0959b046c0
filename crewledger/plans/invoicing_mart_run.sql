-- uses: invoice_line_fact, invoicing_activity, paid_invoice_counts, monthly_invoicers, monthly_malicious_payments
SELECT table_name, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total, failures
FROM (
    SELECT 'invoice_line_fact', count(*), sum(amount), count(*) - count(invoice_id) FROM invoice_line_fact
    UNION ALL SELECT 'invoicing_activity', count(*), sum(request_count)::BIGINT, 0 FROM invoicing_activity
    UNION ALL SELECT 'paid_invoice_counts', count(*), sum(paid_count)::BIGINT, 0 FROM paid_invoice_counts
    UNION ALL SELECT 'monthly_invoicers', count(*), sum(whole_invoicers)::BIGINT, 0 FROM monthly_invoicers
    UNION ALL SELECT 'monthly_malicious_payments', count(*), sum(malicious_amount), 0 FROM monthly_malicious_payments
) t(table_name, row_count, total, failures)
