SELECT user_id AS c_user_id, nullif(user_status, '') AS c_user_status, nullif(country, '') AS c_country,
       nullif(primary_locale, '') AS c_primary_locale, nullif(tenant, '') AS c_tenant,
       nullif(termination_reason, '') AS c_termination_reason, date_created AS c_date_created,
       date_updated AS c_date_updated, first_hired_at AS c_first_hired_at, job_offer_start_at AS c_job_offer_start_at,
       md5(nullif(email, '')) AS email_hash, length(nullif(email, ''))::INT AS email_length,
       regexp_extract(nullif(email, ''), '@([^@]*)', 1) AS email_domain,
       regexp_extract(email_domain, '[^.]*$') AS email_suffix,
       right(translate(nullif(phone, ''), ' -', ''), 4) AS phone_last4
FROM contributors
