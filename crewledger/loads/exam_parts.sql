WITH documents AS (
    SELECT DISTINCT ON (exam_id, load_no) * FROM exam_batches
), all_phases AS (
    SELECT exam_id, load_no, generate_subscripts(phases, 1)::INT - 1 AS ix0, unnest(phases) AS p FROM documents
), all_rater_scores AS (
    SELECT *, generate_subscripts(p.rater_scores, 1)::INT - 1 AS ix1, unnest(p.rater_scores) AS r FROM all_phases
), all_scores AS (
    SELECT *, generate_subscripts(r.scores, 1)::INT - 1 AS ix2, unnest(r.scores) AS s FROM all_rater_scores
)
SELECT 'score' AS table_name, exam_id, ix0, ix1, ix2, s.metric AS payload, s.score, load_no FROM all_scores
UNION ALL SELECT 'rater_score', exam_id, ix0, ix1, NULL, r.rater, NULL, load_no FROM all_rater_scores
UNION ALL SELECT 'phase', exam_id, ix0, NULL, NULL, p.phase_name, NULL, load_no FROM all_phases
UNION ALL SELECT 'rater', exam_id, generate_subscripts(raters, 1)::INT - 1, NULL, NULL, unnest(raters), NULL, load_no
          FROM documents
UNION ALL SELECT 'exam', exam_id, NULL, NULL, NULL, exam_status, NULL, load_no FROM documents
