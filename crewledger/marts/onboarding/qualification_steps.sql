-- uses: timed_steps
SELECT step_id, process_id, user_id, project_id, locale_id, step_name, step_order, step_status, previous_updated_at,
       duration_seconds, document_code,
       coalesce(len([code FOR code IN signatures IF code = document_code]), 0)::INT AS signature_count,
       CASE signature_count WHEN 0 THEN 'NOT_SIGNED' WHEN 1 THEN 'SIGNED' ELSE 'COSIGNED' END AS signature_state
FROM (SELECT *, CASE WHEN attribute_name = 'document' THEN attribute_value END AS document_code FROM timed_steps)
LEFT JOIN contributors USING (user_id)
WHERE process_type = 'QUALIFICATION'
