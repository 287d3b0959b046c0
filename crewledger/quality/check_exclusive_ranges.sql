WITH spans AS (
    SELECT line_id, assignment_id, work_start, work_end, lead(work_start) OVER w AS next_start,
           lead(line_id) OVER w IS NOT NULL AS has_next
    FROM invoice_lines
    WHERE NOT is_special AND coalesce(work_start, work_end) IS NOT NULL
    WINDOW w AS (PARTITION BY assignment_id ORDER BY work_start NULLS LAST, work_end NULLS LAST, line_id)
)
SELECT * EXCLUDE (has_next), (work_start < work_end) IS NOT TRUE AS bad_range,
       has_next AND CASE gap_policy WHEN 'allowed' THEN work_end <= next_start
                                    WHEN 'not_allowed' THEN work_end = next_start
                                    ELSE work_end < next_start END IS NOT TRUE AS bad_gap
FROM (SELECT unnest(['allowed', 'not_allowed', 'required']) AS gap_policy, * FROM spans)
WHERE bad_range OR bad_gap
