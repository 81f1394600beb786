-- product event funnel: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events)
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
       count(*) FILTER (WHERE event_type = 'remove_from_cart')::BIGINT AS removals,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       count(*) FILTER (WHERE event_type IS NULL
                        OR event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase'))::BIGINT
           AS other_events
FROM ev GROUP BY product_id
