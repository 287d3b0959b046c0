-- uses: ip_quality_load
SELECT * FROM ip_quality_load
