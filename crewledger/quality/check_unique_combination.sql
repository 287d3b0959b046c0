SELECT user_id, project_id, locale_id, count(*) AS row_count FROM assignments GROUP BY ALL HAVING row_count > 1
