SELECT dim_name, member_id, last(member_name ORDER BY project_id) AS member_name,
       last(parent_id ORDER BY project_id) AS parent_id, date_trunc('month', min(date_created))::DATE AS month_created,
       TIMESTAMP '2024-06-30 17:00:00' AS loaded_at
FROM (
    SELECT 'project' AS dim_name, project_id AS member_id, project_name AS member_name, customer_id AS parent_id,
           project_id, date_created
    FROM projects
    UNION ALL SELECT 'customer', customer_id, customer_name, client_id, project_id, date_created FROM projects
    UNION ALL SELECT 'client', client_id, client_name, NULL, project_id, date_created FROM projects
)
WHERE member_id IS NOT NULL
GROUP BY dim_name, member_id
