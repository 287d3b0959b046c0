-- uses: invoice_line_fact
SELECT a.project_id, a.locale_id, c.country,
       count(DISTINCT a.user_id) AS active_users, count(DISTINCT f.user_id) AS invoiced_users
FROM assignments a
JOIN contributors c ON c.user_id = a.user_id
LEFT JOIN invoice_line_fact f ON f.user_id = a.user_id AND f.project_id = a.project_id AND f.locale_id = a.locale_id
WHERE assignment_status = 'ACTIVE' AND user_status = 'ACTIVE'
GROUP BY ALL
