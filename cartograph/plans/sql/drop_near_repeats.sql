WITH e AS (
  SELECT DISTINCT event_time, event_type, product_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
    user_id, user_session FROM shop_events
), marked AS (
  SELECT *, COALESCE(event_time - LAG(event_time) OVER alike <= INTERVAL 1 SECOND, FALSE) AS again FROM e
  WINDOW alike AS (PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time NULLS FIRST)
), chained AS (
  SELECT *, SUM(CASE WHEN again THEN 0 ELSE 1 END) OVER (
    PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time NULLS FIRST) AS chain FROM marked
)
SELECT MIN(event_time) AS event_time, event_type, product_id, price, user_id, user_session, COUNT(*) - 1 AS repeats
FROM chained GROUP BY event_type, product_id, price, user_id, user_session, chain
