-- abandoned carts: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND user_session IS NOT NULL),
latest AS (
    SELECT user_session, product_id, max(event_time) AS cart_time
    FROM ev WHERE event_type = 'cart' GROUP BY user_session, product_id),
gone AS (
    SELECT user_session, product_id, max(event_time) AS gone_time
    FROM ev WHERE event_type IN ('remove_from_cart', 'purchase') GROUP BY user_session, product_id)
SELECT latest.user_session, latest.product_id, min(ev.user_id) AS user_id, latest.cart_time, max(ev.price) AS price
FROM latest
JOIN ev ON ev.user_session = latest.user_session AND ev.product_id = latest.product_id
       AND ev.event_time = latest.cart_time AND ev.event_type = 'cart'
LEFT JOIN gone ON gone.user_session = latest.user_session AND gone.product_id = latest.product_id
WHERE gone_time IS NULL OR gone_time < latest.cart_time
GROUP BY latest.user_session, latest.product_id, latest.cart_time
