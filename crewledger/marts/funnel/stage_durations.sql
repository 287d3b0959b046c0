-- uses: lifecycle_fact
SELECT project_id, locale_id,
       avg(applied_at::DATE - registered_at::DATE) AS days_to_apply,
       avg(screened_at::DATE - applied_at::DATE) AS days_to_screen,
       avg(qualified_at::DATE - screened_at::DATE) AS days_to_qualify,
       avg(ready_at::DATE - qualified_at::DATE) AS days_to_ready,
       avg(first_paid_at::DATE - ready_at::DATE) AS days_to_first_pay
FROM lifecycle_fact
GROUP BY project_id, locale_id
