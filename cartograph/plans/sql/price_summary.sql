-- price summary: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase')
SELECT count(price)::BIGINT AS count, avg(price) AS mean, stddev_samp(price) AS std,
       min(price) AS min, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3, max(price) AS max
FROM p
