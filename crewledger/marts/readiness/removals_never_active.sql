-- uses: project_removals
SELECT * EXCLUDE (last_active) FROM project_removals WHERE last_active IS NULL
