-- dedup audit: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events)
SELECT 'events' AS table_name, (SELECT count(*) FROM shop_events)::BIGINT AS rows_before,
       (SELECT count(*) FROM ev)::BIGINT AS rows_after
UNION ALL
SELECT 'items', (SELECT count(*) FROM catalog_rows)::BIGINT,
       (SELECT count(*) FROM (SELECT DISTINCT product_id FROM catalog_rows))::BIGINT
