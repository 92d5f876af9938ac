-- The dated case reports of real domestic states.
SELECT * FROM case_reports WHERE country_region = 'US' AND report_date IS NOT NULL AND province_state != 'Recovered'
