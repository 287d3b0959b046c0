SELECT b.*, count(amount_paid) AS invoice_count, coalesce(sum(amount_paid), 0)::DECIMAL(22, 2) AS total_amount
FROM (
    SELECT n::INT AS bucket_no, if(n > 0, n * 100 - 50, NULL)::DECIMAL(12, 2) AS lower_bound,
           if(n < 21, n * 100 + 50, NULL)::DECIMAL(12, 2) AS upper_bound
    FROM range(22) t(n)
) b
LEFT JOIN invoices
    ON (lower_bound IS NULL OR amount_paid >= lower_bound) AND (upper_bound IS NULL OR amount_paid < upper_bound)
GROUP BY ALL
