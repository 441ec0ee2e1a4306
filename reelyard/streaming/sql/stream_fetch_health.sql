SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
    count(*) FILTER (WHERE status < 400) AS succeeded,
    count(*) FILTER (WHERE status = 429) AS throttled,
    count(*) FILTER (WHERE status // 100 = 4) - throttled AS client_errors,
    count(*) FILTER (WHERE status >= 500) AS server_errors,
    count(*) - count(status) AS no_answer
FROM (SELECT DISTINCT fetch_id, fetched_at, status FROM page_fetches)
GROUP BY hour_start
