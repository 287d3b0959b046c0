-- A time is valid if writing it out again gives the same text.
SELECT * EXCLUDE (created, login) REPLACE (
    CASE WHEN year(created) > 0 AND strftime(created, '%Y/%m/%d %H:%M:%S.%f') = created_at
         THEN created END AS created_at,
    CASE WHEN year(login) > 0 AND strftime(login, '%Y/%m/%d %H:%M:%S.%f') = login_at
         THEN login END AS login_at,
    CASE WHEN regexp_full_match(fraud_score, '[0-9]{1,3}') THEN fraud_score::INT END AS fraud_score
)
FROM (
    SELECT *, try_strptime(created_at, '%Y/%m/%d %H:%M:%S.%f') AS created,
           try_strptime(login_at, '%Y/%m/%d %H:%M:%S.%f') AS login
    FROM ip_feed
)
