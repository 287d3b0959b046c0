-- uses: candidate_list, contributor_dim
SELECT l.*, d.contributor_name, d.age, d.gender, d.language_code, d.dialect, d.locale_country, d.spoken_fluency,
       d.written_fluency, d.is_unsubscribed, d.tenant, d.days_in_status,
       c.phone, c.date_created AS registered_at, c.date_updated AS updated_at
FROM candidate_list l JOIN contributor_dim d USING (user_id) JOIN contributors c USING (user_id)
