SELECT check_name, failures::BIGINT AS failures, failures = 0 AS passed
FROM (VALUES
    ('not_null', (SELECT count(*) FROM contributors WHERE email IS NULL)),
    ('unique', (SELECT count(email) FROM (SELECT email FROM contributors GROUP BY email HAVING count(*) > 1))),
    ('not_null_where', (SELECT count(*) FROM contributors WHERE user_status = 'ACTIVE' AND payee_code IS NULL)),
    ('unique_where', (SELECT count(email) FROM (
        SELECT email FROM contributors WHERE user_status = 'ACTIVE' GROUP BY email HAVING count(*) > 1))),
    ('accepted_values', (
        SELECT count(DISTINCT tenant) FROM contributors WHERE tenant NOT IN ('open-crowd', 'managed-crowd', 'agency'))),
    ('not_accepted_values', (SELECT count(DISTINCT country) FROM contributors WHERE country IN ('ZZ', ''))),
    ('not_empty_string', (SELECT count(*) FROM contributors WHERE first_name = '')),
    ('at_least_one', (SELECT (count(termination_reason) = 0)::INT FROM contributors)),
    ('not_constant', (SELECT (count(DISTINCT user_status) = 1)::INT FROM contributors)),
    ('not_null_proportion', (SELECT (10 * count(phone) < 9 * count(*))::INT FROM contributors)),
    ('columns_match', (
        SELECT (list_sort(list(lower(column_name))) != list_sort([
            'user_id', 'user_status', 'first_name', 'last_name', 'email', 'phone', 'country', 'primary_locale',
            'tenant', 'payee_code', 'termination_reason', 'date_created', 'date_updated', 'first_hired_at',
            'job_offer_start_at', 'team_types', 'profiles', 'languages', 'notes', 'signatures', 'quiz_attempts'
        ]))::INT
        FROM (DESCRIBE contributors)))
) t(check_name, failures)
