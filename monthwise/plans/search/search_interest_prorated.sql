WITH weeks AS (
    SELECT category, week_start_date, max(trends) AS web, max(trends_web) AS image, max(trends_video) AS video
    FROM search_interest
    WHERE category IS NOT NULL AND week_start_date IS NOT NULL
    GROUP BY category, week_start_date, batch
    QUALIFY batch = max(batch) OVER (PARTITION BY category, week_start_date)
), days AS (
    SELECT *, week_start_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS day FROM weeks
)
SELECT category, date_trunc('month', day)::DATE AS month_start, count(*) AS n_days,
    coalesce(sum(web / 7), 0) AS interest_web,
    coalesce(sum(image / 7), 0) AS interest_image,
    coalesce(sum(video / 7), 0) AS interest_video
FROM days
GROUP BY ALL
