WITH baskets AS (
  SELECT DISTINCT user_session, product_id FROM shop_events
  WHERE event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL
), sold AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS sessions
  FROM baskets x JOIN baskets y ON x.user_session = y.user_session AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, sessions, sessions / a.n AS share_a, sessions / b.n AS share_b
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
