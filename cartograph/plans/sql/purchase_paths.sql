WITH e AS (
  SELECT user_session, product_id, event_type, event_time FROM shop_events
  WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), v AS (SELECT user_session, product_id, MIN(event_time) AS view_time FROM e WHERE event_type = 'view' GROUP BY 1, 2),
c AS (
  SELECT user_session, product_id, view_time, MIN(event_time) AS cart_time
  FROM v LEFT JOIN (SELECT * FROM e WHERE event_type = 'cart') k USING (user_session, product_id)
  WHERE event_time >= view_time GROUP BY 1, 2, 3
), p AS (
  SELECT user_session, product_id, cart_time, MIN(event_time) AS purchase_time
  FROM c JOIN (SELECT * FROM e WHERE event_type = 'purchase') k USING (user_session, product_id)
  WHERE event_time >= cart_time GROUP BY 1, 2, 3
)
SELECT v.product_id, COUNT(*) AS viewed, COUNT(c.cart_time) AS carted, COUNT(p.purchase_time) AS purchased,
  AVG(EPOCH(c.cart_time) - EPOCH(v.view_time)) AS seconds_to_cart,
  AVG(EPOCH(p.purchase_time) - EPOCH(p.cart_time)) AS seconds_to_purchase
FROM v LEFT JOIN c USING (user_session, product_id) LEFT JOIN p USING (user_session, product_id)
GROUP BY v.product_id
