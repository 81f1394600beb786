-- brand revenue: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase'),
cat AS (
    SELECT product_id,
           max(CAST(NULLIF(category_id, 'NaN') AS DECIMAL(38,0))) AS category_id,
           max(NULLIF(category_code, 'NaN')) AS category_code,
           max(NULLIF(brand, 'NaN')) AS brand
    FROM catalog_rows GROUP BY product_id),
ep AS (SELECT p.*, cat.category_code, cat.brand FROM p LEFT JOIN cat ON p.product_id = cat.product_id)
SELECT brand, count(*)::BIGINT AS purchases, sum(price::DECIMAL(20,6))::DOUBLE AS revenue,
       count(DISTINCT user_id)::BIGINT AS buyers
FROM ep GROUP BY brand
