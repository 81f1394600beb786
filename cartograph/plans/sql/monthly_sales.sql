-- monthly sales: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase')
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month,
       strftime(date_trunc('month', event_time), '%b') AS month_label,
       sum(price::DECIMAL(20,6))::DOUBLE AS total_sales,
       sum(price::DECIMAL(20,6))::DOUBLE / 1000000.0 AS total_sales_million
FROM p GROUP BY 1, 2
