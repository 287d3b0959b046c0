SELECT a.*, c.user_status, c.country, a.date_created::DATE AS registration_date,
       user_status IN ('ACTIVE', 'EXPRESS_ACTIVE') AS working,
       user_status IN ('ACTIVE', 'EXPRESS_ACTIVE', 'SUSPENDED', 'TERMINATED') AS hired,
       user_status = 'CONTRACT_PENDING' AS pending
FROM assignments a
JOIN (
    SELECT user_id, user_status,
           translate(country, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country
    FROM contributors
) c USING (user_id)
WHERE user_status NOT IN ('INTERNAL', 'PARTNER')
  AND country IN (
      SELECT translate(code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
      FROM lookups WHERE kind = 'country'
  )
