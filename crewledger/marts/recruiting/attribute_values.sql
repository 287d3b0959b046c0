-- uses: active_enabled_assignments
SELECT assignment_id, (n - 1)::INT AS attribute_no, user_id, project_id, e.attribute_name, e.string_value,
       CASE WHEN e.boolean_value = 1 THEN 'True' WHEN e.boolean_value IS NOT NULL THEN 'False' END AS boolean_text,
       e.numeric_value, concat(e.string_value, boolean_text, e.numeric_value) AS attribute_value
FROM (SELECT *, unnest(custom_attributes) AS e, generate_subscripts(custom_attributes, 1) AS n FROM assignments)
WHERE e.is_disabled = 0 AND assignment_id IN (SELECT assignment_id FROM active_enabled_assignments)
