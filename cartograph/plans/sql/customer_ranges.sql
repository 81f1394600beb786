-- customer ranges: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase'),
b AS (
    SELECT user_id, count(*) AS frequency, sum(price::DECIMAL(20,6))::DOUBLE AS total_spent
    FROM p GROUP BY user_id)
SELECT 'frequency' AS measure, count(*)::BIGINT AS n, min(frequency)::DOUBLE AS min,
       max(frequency)::DOUBLE AS max
FROM b WHERE frequency <= 40
UNION ALL
SELECT 'spend', count(total_spent)::BIGINT, min(total_spent), max(total_spent) FROM b WHERE total_spent < 225
