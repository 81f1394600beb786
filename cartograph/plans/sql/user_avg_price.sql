-- user avg price: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase'),
u AS (SELECT user_id, avg(price) AS avg_basket_price FROM p GROUP BY user_id)
SELECT * FROM u
