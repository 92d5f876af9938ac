SELECT line_id, batch, province_state, report_date,
    people_at_least_one_dose AS total_vaccinations, people_fully_vaccinated,
    coalesce(people_at_least_one_dose, 0) - coalesce(people_fully_vaccinated, 0) AS people_partially_vaccinated
FROM vaccine_reports
WHERE country_region = 'US' AND coalesce(province_state, '') NOT IN (
    'Department of Defense', 'Federal Bureau of Prisons', 'Indian Health Services',
    'Long Term Care (LTC) Program', 'Veterans Health Administration'
)
