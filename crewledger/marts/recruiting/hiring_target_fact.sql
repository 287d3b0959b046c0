SELECT project_id, (n - 1)::INT AS target_no, customer_id, project_status, e.*
FROM (SELECT *, unnest(hiring_targets) AS e, generate_subscripts(hiring_targets, 1) AS n FROM projects)
