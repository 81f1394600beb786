-- event type share: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
c AS (SELECT event_type, count(*)::BIGINT AS count FROM ev GROUP BY event_type)
SELECT event_type, count, 100.0 * count / sum(count) OVER () AS pct,
       count = max(count) OVER () AS is_largest
FROM c
