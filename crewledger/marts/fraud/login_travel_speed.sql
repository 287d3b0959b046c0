-- uses: ip_quality_load
SELECT quality_id, user_id, login_at, p.quality_id AS previous_quality_id,
       2 * 3961 * asin(least(1, sqrt(
           sin(radians(latitude - p.latitude) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(p.latitude)) * sin(radians(longitude - p.longitude) / 2) ** 2
       ))) AS miles,
       miles * 1.60934 AS km,
       (epoch_us(login_at) - epoch_us(p.login_at)) / 3.6e9 AS elapsed_hours,
       km > 900 * elapsed_hours AS impossible
FROM (
    SELECT *, lag(q) OVER (PARTITION BY user_id ORDER BY login_at, quality_id) AS p
    FROM ip_quality_load q
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
WHERE p.quality_id IS NOT NULL
