SELECT user_id FROM contributors WHERE user_status = 'TERMINATED' AND termination_reason = 'MALICIOUSNESS'
