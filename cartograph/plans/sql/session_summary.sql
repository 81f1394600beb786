-- session summary: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events)
SELECT user_session, min(user_id) AS user_id, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       sum(CASE WHEN event_type = 'purchase' THEN price::DECIMAL(20,6) END)::DOUBLE AS spend,
       min(event_time) AS first_time, max(event_time) AS last_time,
       date_diff('second', min(event_time), max(event_time))::BIGINT AS seconds
FROM ev WHERE user_session IS NOT NULL GROUP BY user_session
