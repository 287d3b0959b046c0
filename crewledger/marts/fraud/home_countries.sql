SELECT user_id, code AS home_country
FROM contributors LEFT JOIN lookups
  ON kind = 'country' AND code = translate(trim(country, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
