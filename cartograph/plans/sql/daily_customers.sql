-- daily customers: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase')
SELECT CAST(event_time AS DATE) AS purchase_date,
       count(DISTINCT user_id)::BIGINT AS number_of_customers
FROM p GROUP BY 1
