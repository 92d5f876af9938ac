-- Per month, the traffic of all sites in the newest batch that has the month.
SELECT time_period AS month_start, sum(total_traffic) AS total_traffic
FROM {{web_traffic_monthly}}
GROUP BY batch, time_period
QUALIFY batch = max(batch) OVER (PARTITION BY time_period)
