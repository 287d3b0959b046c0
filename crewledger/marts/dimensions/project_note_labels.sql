SELECT project_id, project_name, customer_id,
       coalesce([k FOR k IN ['Auditor', 'Not Managed', 'Managed'] IF contains(internal_notes, k)][1],
                'Needs Updating') AS work_mode,
       coalesce([k FOR k IN ['Map Search', 'Search', 'Speech', 'AI'] IF contains(internal_notes, k)][1],
                'Needs Updating') AS vertical
FROM projects
