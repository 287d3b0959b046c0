WITH days AS (
    SELECT unnest(range(TIMESTAMP '2024-05-17', TIMESTAMP '2024-07-01', INTERVAL 1 DAY)) AS midnight
), spans AS (
    SELECT user_id, midnight::DATE AS work_date, line_id,
           range(greatest(date_trunc('minute', work_start), midnight),
                 least(date_trunc('minute', work_end), midnight + INTERVAL 1 DAY), INTERVAL 1 MINUTE) AS minutes
    FROM invoice_lines JOIN assignments USING (assignment_id)
    JOIN days ON work_start < midnight + INTERVAL 1 DAY AND work_end > midnight
    WHERE NOT is_special
)
SELECT user_id, work_date, count(*) AS billed_minutes, count(DISTINCT line_id) AS line_count,
       count(*) - count(DISTINCT billed) AS overlap_minutes
FROM (SELECT user_id, work_date, line_id, unnest(minutes) AS billed FROM spans)
GROUP BY ALL HAVING count(*) >= 720
