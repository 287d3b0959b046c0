-- uses: funnel_assignments, invoice_line_fact
SELECT assignment_id, user_id, project_id, locale_id, country, registration_date, user_status, assignment_status,
       ((hired OR pending OR user_status = 'ON_HOLD') AND (has_applied OR assignment_status = 'REGISTERED'))::INT
           AS registered,
       ((hired OR pending) AND has_applied)::INT AS applied,
       ((hired OR pending) AND was_screened)::INT AS screened,
       ((hired OR pending) AND passed)::INT AS qualified,
       (hired AND passed)::INT AS ready,
       EXISTS (
           SELECT 1 FROM invoice_line_fact f
           WHERE f.user_id = a.user_id AND f.project_id = a.project_id AND invoice_status = 'PAID'
       )::INT AS invoiced
FROM (
    SELECT *, assignment_status = 'ACTIVE' OR (assignment_status = 'REVOKED' AND active_date IS NOT NULL) AS passed,
           assignment_status IN ('QUALIFYING', 'EXAM_SCHEDULED', 'EXAM_FAILED', 'ACTIVE', 'REVOKED') AS was_screened,
           was_screened OR assignment_status IN ('APPLICATION_RECEIVED', 'REJECTED') AS has_applied
    FROM funnel_assignments
) a
