SELECT *,
       lag(date_updated) OVER (
           PARTITION BY process_type, user_id, if(process_type = 'QUALIFICATION', project_id, process_id)
           ORDER BY date_created, step_order, step_id
       ) AS previous_updated_at,
       CASE WHEN step_order = 1 THEN date_created WHEN step_order > 1 THEN previous_updated_at END AS began,
       CASE WHEN step_status = 'COMPLETE'
            THEN date_diff('second', date_trunc('second', began), date_trunc('second', date_updated))
       END AS duration_seconds
FROM (
    SELECT DISTINCT ON (step_id) s.*, a.project_id, a.locale_id
    FROM process_steps s
    JOIN assignments a ON a.user_id = s.user_id
    WHERE s.process_id = CASE process_type WHEN 'QUALIFICATION' THEN qualification_process_id
                                           WHEN 'REGISTRATION' THEN registration_process_id END
    ORDER BY assignment_id
)
