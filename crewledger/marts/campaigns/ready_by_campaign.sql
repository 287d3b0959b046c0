-- uses: funnel_stage_flags, signup_attribution
SELECT assignment_id, user_id, project_id, registration_date,
       if(s.campaign_source = 'Paid', 'Paid', 'Not Paid') AS campaign_source
FROM funnel_stage_flags LEFT JOIN signup_attribution s USING (user_id)
WHERE ready = 1
