-- uses: lifecycle_fact
SELECT project_id, locale_id, max(registration_date) AS registration_date, max(country) AS country,
       sum(registered)::BIGINT AS registered, sum(applied)::BIGINT AS applied, sum(screened)::BIGINT AS screened,
       sum(qualified)::BIGINT AS qualified, sum(ready)::BIGINT AS ready,
       count(DISTINCT user_id) FILTER (last_paid_at IS NOT NULL) AS invoiced
FROM lifecycle_fact
GROUP BY project_id, locale_id
