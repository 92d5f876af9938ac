SELECT category, week_start_date, date_trunc('month', week_start_date)::DATE AS month_start,
    trends AS interest_web, trends_web AS interest_image, trends_video AS interest_video
FROM (SELECT DISTINCT * EXCLUDE (batch) FROM search_interest)
