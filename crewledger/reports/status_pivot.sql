SELECT project_id,
       count(*) FILTER (assignment_status = 'REGISTERED') AS n_registered,
       count(*) FILTER (assignment_status = 'QUALIFYING') AS n_qualifying,
       count(*) FILTER (assignment_status = 'REJECTED') AS n_rejected,
       count(*) FILTER (assignment_status = 'ACTIVE') AS n_active,
       count(*) FILTER (assignment_status = 'REVOKED') AS n_revoked,
       count(DISTINCT user_id) FILTER (assignment_status = 'ACTIVE') AS active_users,
       count(DISTINCT user_id) FILTER (assignment_status = 'REVOKED') AS revoked_users,
       max(effective_rate) FILTER (assignment_status = 'ACTIVE') AS active_top_rate,
       max(effective_rate) FILTER (assignment_status = 'REVOKED') AS revoked_top_rate
FROM assignments
GROUP BY project_id
