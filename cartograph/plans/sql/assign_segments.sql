-- assign segments: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase'),
prof AS (
    SELECT user_id, count(*)::BIGINT AS purchase_count,
           sum(price::DECIMAL(20,6))::DOUBLE AS total_spent, avg(price) AS avg_order_value,
           min(event_time) AS first_purchase, max(event_time) AS last_purchase,
           floor(date_diff('microsecond', max(event_time), TIMESTAMP '2023-12-01 00:00:00') / 86400000000)::BIGINT
               AS days_since_last,
           (floor(date_diff('microsecond', min(event_time), max(event_time)) / 86400000000) + 1)::BIGINT
               AS customer_lifetime
    FROM p GROUP BY user_id),
seg AS (
    SELECT prof.*,
           CASE WHEN days_since_last > 365 THEN 'Inactive Customer'
                WHEN purchase_count <= 2 THEN 'New Customer'
                WHEN total_spent >= t.t90 THEN 'Platinum Customer'
                WHEN total_spent >= t.t70 THEN 'Gold Customer'
                ELSE 'Silver Customer' END AS segment
    FROM prof, (SELECT quantile_cont(total_spent, 0.9) AS t90, quantile_cont(total_spent, 0.7) AS t70
                FROM prof) AS t)
SELECT user_id, purchase_count, total_spent, days_since_last, segment FROM seg
