-- uses: invoice_line_fact, malicious_accounts
SELECT project_id, strftime(start_date, '%b-%Y') AS payment_month, project_type, client_id,
       sum(amount)::DECIMAL(28, 2) AS total_amount, count(m.user_id) AS malicious_lines,
       (sum(amount) FILTER (m.user_id IS NOT NULL))::DECIMAL(28, 2) AS malicious_amount
FROM invoice_line_fact f LEFT JOIN malicious_accounts m ON m.user_id = f.user_id
WHERE invoice_status = 'PAID' AND amount IS NOT NULL AND project_id IS NOT NULL AND client_id IS NOT NULL
  AND start_date IS NOT NULL
GROUP BY ALL
HAVING malicious_lines > 0
