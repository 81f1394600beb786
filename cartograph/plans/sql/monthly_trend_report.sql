-- monthly trend report: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase')
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month,
       strftime(date_trunc('month', event_time), '%Y-%m') AS label,
       sum(price::DECIMAL(20,6))::DOUBLE AS revenue, count(*)::BIGINT AS purchases,
       avg(price) AS avg_order_value
FROM p
WHERE event_time >= TIMESTAMP '2022-10-01 00:00:00' AND event_time <= TIMESTAMP '2023-02-28 00:00:00'
GROUP BY 1, 2
