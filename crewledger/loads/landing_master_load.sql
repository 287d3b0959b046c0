-- uses: exam_parts
SELECT table_name, md5(concat_ws('-', exam_id, ix0, ix1, ix2)) AS unique_key, * EXCLUDE (table_name)
FROM exam_parts
QUALIFY load_no = max(load_no) OVER (PARTITION BY table_name, exam_id, ix0, ix1, ix2)
