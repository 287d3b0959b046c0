SELECT *, if(date_created < TIMESTAMP '2023-06-30 23:59:59.999', 1, 2) AS run_no
FROM status_changes
WHERE date_created > TIMESTAMP '2022-07-01' AND date_created < TIMESTAMP '2024-06-30 23:59:59.999'
