-- enrich events: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
cat AS (
    SELECT product_id,
           max(CAST(NULLIF(category_id, 'NaN') AS DECIMAL(38,0))) AS category_id,
           max(NULLIF(category_code, 'NaN')) AS category_code,
           max(NULLIF(brand, 'NaN')) AS brand
    FROM catalog_rows GROUP BY product_id)
SELECT ev.*, cat.category_id, cat.category_code, cat.brand
FROM ev LEFT JOIN cat ON ev.product_id = cat.product_id
