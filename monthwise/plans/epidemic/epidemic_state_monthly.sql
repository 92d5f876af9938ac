WITH panel AS (
    SELECT *, row_number() OVER (ORDER BY report_date, vaccine_line, case_line, risk_line) AS place
    FROM {{epidemic_state_daily}}
)
SELECT batch, province_state, date_trunc('month', report_date)::DATE AS month_start,
    arg_max(people_fully_vaccinated, place) AS people_fully_vaccinated,
    arg_max(people_partially_vaccinated, place) AS people_partially_vaccinated,
    sum(population)::BIGINT AS population,
    arg_max(total_cases, place) AS total_cases,
    arg_max(total_deaths, place) AS total_deaths,
    arg_max(total_vaccinations, place) AS total_vaccinations,
    arg_max(100 * total_vaccinations / nullif(population, 0), place) AS total_vaccinations_per_hundred,
    arg_max(100 * people_partially_vaccinated / nullif(population, 0), place) AS people_vaccinated_per_hundred,
    arg_max(avg_new_cases_7, place) AS avg_new_cases_7
FROM panel
GROUP BY ALL
