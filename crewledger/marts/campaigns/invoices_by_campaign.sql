-- uses: invoice_line_fact, signup_attribution
SELECT DISTINCT invoice_id, project_id, user_id, if(s.campaign_source = 'Paid', 'Paid', 'Not Paid') AS campaign_source,
       start_date AS invoice_month
FROM invoice_line_fact JOIN contributors USING (user_id) LEFT JOIN signup_attribution s USING (user_id)
WHERE requested_at >= TIMESTAMP '2022-01-01' AND project_id IS NOT NULL AND user_status NOT IN ('INTERNAL', 'PARTNER')
