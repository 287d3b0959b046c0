SELECT DISTINCT user_id, invoice_status, start_date AS invoice_date,
       if(invoice_status = 'PAID', amount_paid, amount_authorized) AS amount, payee_code
FROM invoices JOIN contributors USING (user_id)
WHERE invoice_status = 'APPROVED' OR (invoice_status = 'PAID' AND amount_paid IS NOT NULL)
