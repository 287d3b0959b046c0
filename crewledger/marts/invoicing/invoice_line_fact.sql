WITH booked AS (
    SELECT l.* EXCLUDE (project_id), a.locale_id, a.effective_rate,
           CASE WHEN l.is_special THEN i.user_id ELSE a.user_id END AS user_id,
           CASE WHEN l.is_special THEN l.project_id ELSE a.project_id END AS project_id,
           c.country AS user_country, i.invoice_status, i.start_date, i.end_date, i.date_created AS requested_at,
           date_diff('day', i.end_date, i.date_updated::DATE)::INT AS days_to_pay,
           list_max([e.date_created FOR e IN i.invoice_events IF e.event_type = 'SUBMITTED']) AS submitted_at,
           coalesce(date_diff('minute', date_trunc('minute', l.work_start), date_trunc('minute', l.work_end)), 0)
               AS minutes
    FROM invoice_lines l
    LEFT JOIN invoices i ON i.invoice_id = l.invoice_id
    LEFT JOIN assignments a ON a.assignment_id = l.assignment_id
    LEFT JOIN contributors c ON c.user_id = i.user_id
), priced AS (
    -- Whole numbers of 1/6000 cent keep the rounding exact.
    SELECT b.*, p.client_id, p.project_type, p.rate_type,
           CASE p.rate_type WHEN 'HOURLY' THEN (effective_rate * 10000)::HUGEINT * minutes
                            WHEN 'PIECERATE' THEN (effective_rate * 10000)::HUGEINT * units * 60
                            ELSE 0 END AS parts
    FROM booked b LEFT JOIN projects p ON p.project_id = b.project_id
)
SELECT line_id, invoice_id, user_id, user_country, project_id, locale_id, client_id, project_type, invoice_status,
       start_date, end_date, requested_at,
       CASE WHEN is_special THEN special_type ELSE rate_type END AS rate_type,
       CASE WHEN is_special THEN trunc(millis / 3600000) ELSE minutes / 60 END AS worked_hours,
       CASE WHEN NOT is_special THEN coalesce(units, 0) END AS units,
       CASE WHEN is_special THEN special_rate ELSE effective_rate END AS effective_rate,
       CASE WHEN is_special THEN dollar_amount
            ELSE (sign(parts) * ((abs(parts) + 3000) // 6000))::DECIMAL(20, 0) * 0.01 END::DECIMAL(18, 2) AS amount,
       days_to_pay, submitted_at
FROM priced
