-- unmatched products: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events)
SELECT product_id, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM ev
WHERE product_id IS NULL
   OR product_id NOT IN (SELECT product_id FROM catalog_rows WHERE product_id IS NOT NULL)
GROUP BY product_id
