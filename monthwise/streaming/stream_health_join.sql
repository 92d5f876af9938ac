SELECT c.line_id AS case_line, v.line_id AS vaccine_line, batch, province_state, report_date,
    confirmed, deaths, people_at_least_one_dose, people_fully_vaccinated
FROM (FROM case_reports WHERE country_region = 'US') c
FULL JOIN (FROM vaccine_reports WHERE country_region = 'US') v USING (batch, province_state, report_date)
WHERE province_state IS NOT NULL AND report_date IS NOT NULL
