SELECT user_id, first_name || ' ' || last_name AS employee_name, 'PROJECT_MANAGER' AS employee_role,
       TIMESTAMP '2024-06-30 17:00:00' AS loaded_at
FROM contributors
WHERE list_contains(team_types, 'PROJECT_MANAGER')
