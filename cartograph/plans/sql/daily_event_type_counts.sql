-- daily event type counts: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events)
SELECT CAST(event_time AS DATE) AS event_date, event_type, count(*)::BIGINT AS events
FROM ev GROUP BY 1, 2
