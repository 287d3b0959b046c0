-- uses: exam_parts, landing_master_load
SELECT *, abs(master_rows - source_rows) AS diff_count, master_rows = source_rows AS passed
FROM (
    SELECT table_name,
           (SELECT count(*) FROM landing_master_load m WHERE m.table_name = t.table_name) AS master_rows,
           (SELECT count(*)
            FROM exam_parts p
            JOIN (SELECT exam_id, max(load_no) AS load_no FROM exam_batches GROUP BY exam_id) USING (exam_id, load_no)
            WHERE p.table_name = t.table_name) AS source_rows
    FROM unnest(['exam', 'rater', 'phase', 'rater_score', 'score']) t(table_name)
)
