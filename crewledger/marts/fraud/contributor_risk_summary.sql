-- uses: unlisted_activity, paid_or_approved_amounts, ip_risk_profile
WITH all_notes AS (
    SELECT user_id, note.note_text, note.date_created,
           translate(note.note_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT user_id, unnest(notes) AS note FROM contributors)
), audit_notes AS (
    SELECT DISTINCT ON (user_id) user_id, note_text AS audit_note, date_created AS audit_at FROM all_notes
    WHERE regexp_matches(folded, 'integrity_(audit|cleared|terminated)')
    ORDER BY date_created DESC NULLS LAST, note_text DESC
), fraud_notes AS (
    SELECT DISTINCT ON (user_id) user_id, note_text AS fraud_note, date_created AS fraud_note_at FROM all_notes
    WHERE regexp_matches(folded, 'fraud|suspicious|cheat')
    ORDER BY date_created DESC NULLS LAST, note_text DESC
), addresses AS (
    SELECT user_id, count(DISTINCT ip_address) FILTER (date_created >= TIMESTAMP '2024-05-17') AS ips_45d
    FROM unlisted_activity GROUP BY user_id
), amounts AS (
    SELECT user_id, sum(amount)::DECIMAL(22, 2) AS amount_45d
    FROM paid_or_approved_amounts WHERE invoice_date >= DATE '2024-05-17' GROUP BY user_id
), reviews AS (
    SELECT user_id, count(*) FILTER (high_risk) AS high_risk_rows, count(*) FILTER (needs_review) AS review_rows,
           string_agg(DISTINCT review_reason, ',' ORDER BY review_reason) AS review_reasons
    FROM ip_risk_profile GROUP BY user_id
)
SELECT *
FROM (SELECT user_id FROM contributors)
LEFT JOIN addresses USING (user_id)
LEFT JOIN amounts USING (user_id)
LEFT JOIN audit_notes USING (user_id)
LEFT JOIN fraud_notes USING (user_id)
LEFT JOIN reviews USING (user_id)
