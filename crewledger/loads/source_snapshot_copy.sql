SELECT * FROM activity_log
