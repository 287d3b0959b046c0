SELECT invoice_id,
       date_diff('hour', date_trunc('hour', a), date_trunc('hour', b)) AS span_hours,
       b::DATE - a::DATE AS span_days,
       (span_days - dayofweek(b) + dayofweek(a)) // 7 AS span_weeks,
       12 * (year(b) - year(a)) + month(b) - month(a) AS span_months,
       4 * (year(b) - year(a)) + quarter(b) - quarter(a) AS span_quarters,
       year(b) - year(a) AS span_years,
       last_day(start_date) AS month_end,
       (date_trunc('quarter', start_date) + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end,
       make_date(year(start_date), 12, 31) AS year_end,
       a + INTERVAL 1 MONTH AS due_at,
       (coalesce(amount_authorized, 0) - coalesce(amount_paid, 0))::DECIMAL(13, 2) AS open_amount
FROM (SELECT *, date_created AS a, date_updated AS b FROM invoices)
