-- uses: contributor_dim, project_customer_client_dims, locale_dim, quiz_question_dim, project_note_labels
-- uses: employee_dim_load
SELECT table_name, row_count, total::DECIMAL(38, 2) AS control_total, failures
FROM (
    SELECT 'contributor_dim', count(*), count(last_login), count(*) - count(DISTINCT user_id) FROM contributor_dim
    UNION ALL SELECT 'project_customer_client_dims', count(*), count(parent_id),
                     count(*) FILTER (dim_name = 'customer') - count(DISTINCT member_id) FILTER (dim_name = 'customer')
              FROM project_customer_client_dims
    UNION ALL SELECT 'locale_dim', count(*), count(country_name), 0 FROM locale_dim
    UNION ALL SELECT 'quiz_question_dim', count(*), count(question_id), 0 FROM quiz_question_dim
    UNION ALL SELECT 'project_note_labels', count(*), count(*) FILTER (vertical = 'Needs Updating'), 0
              FROM project_note_labels
    UNION ALL SELECT 'employee_dim_load', count(*), count(employee_name), 0 FROM employee_dim_load
) t(table_name, row_count, total, failures)
