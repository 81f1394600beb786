-- source file profile: DuckDB statement over the source tables as views.
WITH x AS (
    SELECT source_file, event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM x) GROUP BY source_file),
a AS (
    SELECT source_file, count(*) AS row_count,
           count(*) FILTER (WHERE event_time IS NULL) AS null_times,
           count(*) FILTER (WHERE user_id IS NULL) AS null_users,
           count(*) FILTER (WHERE product_id IS NULL) AS null_products,
           count(*) FILTER (WHERE price IS NULL OR price < 0) AS bad_prices,
           min(event_time) AS min_time, max(event_time) AS max_time,
           count(DISTINCT date_trunc('month', event_time)) AS months
    FROM x GROUP BY source_file)
SELECT a.source_file, row_count::BIGINT AS row_count, distinct_rows::BIGINT AS distinct_rows,
       null_times::BIGINT AS null_times, null_users::BIGINT AS null_users,
       null_products::BIGINT AS null_products, bad_prices::BIGINT AS bad_prices, min_time, max_time,
       months::BIGINT AS months
FROM a JOIN d ON a.source_file = d.source_file
