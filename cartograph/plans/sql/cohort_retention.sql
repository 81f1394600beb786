-- cohort retention: DuckDB statement over the source tables as views.
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month
    FROM shop_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL),
cohort AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT cohort_month, month, date_diff('month', cohort_month, month)::INT AS months_since,
       cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS buyers, count(*) / cohort_size AS retention
FROM active JOIN cohort USING (user_id) JOIN size USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
