-- uses: contributor_risk_summary, country_pay_rates
WITH latest_profile AS (
    SELECT DISTINCT ON (user_id) user_id, e.age, e.gender
    FROM (SELECT user_id, unnest(profiles) AS e, generate_subscripts(profiles, 1) AS n FROM contributors)
    ORDER BY e.date_created DESC NULLS LAST, n DESC
), latest_language AS (
    SELECT DISTINCT ON (user_id) user_id, e.locale_code, e.spoken_fluency, e.written_fluency
    FROM (SELECT user_id, unnest(languages) AS e, generate_subscripts(languages, 1) AS n FROM contributors)
    WHERE e.is_primary = 1 AND e.language_status = 'ACTIVE'
    ORDER BY e.date_created DESC NULLS LAST, n DESC
), latest_opt_out AS (
    SELECT DISTINCT ON (user_id) user_id, e.is_unsubscribed
    FROM (SELECT user_id, assignment_id, unnest(opt_outs) AS e, generate_subscripts(opt_outs, 1) AS n FROM assignments)
    WHERE e.mail_type = 'RECRUITMENT'
    ORDER BY e.date_updated DESC NULLS LAST, assignment_id DESC, n DESC
), logins AS (
    SELECT user_id, max(date_created) AS last_login FROM activity_log
    WHERE activity_type = 'LOGIN' AND date_created >= TIMESTAMP '2024-01-01' GROUP BY user_id
)
SELECT c.user_id, first_name || ' ' || last_name AS contributor_name, email, c.country, user_status, tenant, payee_code,
       termination_reason, date_created, (DATE '2024-07-01' - date_updated::DATE)::INT AS days_in_status, last_login,
       age, gender, coalesce(c.primary_locale, l.code) AS primary_locale,
       coalesce(c.primary_locale, l.code)[1:3] AS language_code, coalesce(c.primary_locale, l.code)[5:7] AS dialect,
       l.country_code AS locale_country, spoken_fluency, written_fluency, is_unsubscribed,
       pay_rate AS country_pay_rate, r.* EXCLUDE (user_id)
FROM contributors c
JOIN contributor_risk_summary r USING (user_id)
LEFT JOIN latest_profile USING (user_id)
LEFT JOIN latest_language USING (user_id)
LEFT JOIN latest_opt_out USING (user_id)
LEFT JOIN logins USING (user_id)
LEFT JOIN lookups l ON l.kind = 'locale' AND l.code = locale_code
LEFT JOIN country_pay_rates USING (country)
