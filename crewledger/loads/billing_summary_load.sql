SELECT 1 AS run_no,
       TIMESTAMP '2022-07-01' + to_weeks(((epoch_us(date_created - TIMESTAMP '2022-07-01') - 1) // 604800000000)::INT)
           AS period_start,
       user_id, count(*) AS line_count, max(date_created) AS last_requested, max(units) AS max_units,
       (sign(sum(dollar_amount)) * (((200 * abs(sum(dollar_amount)))::HUGEINT + count(dollar_amount))
           // (2 * count(dollar_amount))) * 0.01)::DECIMAL(12, 2) AS mean_dollars
FROM invoice_lines JOIN invoices USING (invoice_id)
WHERE date_created > TIMESTAMP '2022-07-01' AND date_created < TIMESTAMP '2024-06-30 23:59:59.999'
GROUP BY period_start, user_id
