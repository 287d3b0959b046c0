SELECT code AS country, rate.pay_rate
FROM (
    SELECT code, unnest(pay_rates) AS rate, generate_subscripts(pay_rates, 1) AS n FROM lookups WHERE kind = 'country'
)
WHERE rate.rate_type = 'HOURLY' AND rate.province IS NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY rate.date_updated DESC NULLS LAST, n DESC) = 1
