-- spend bands: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase'),
b AS (
    SELECT user_id, count(*) AS frequency, sum(price::DECIMAL(20,6))::DOUBLE AS total_spent
    FROM p GROUP BY user_id),
banded AS (
    SELECT CASE WHEN total_spent > 0 AND total_spent <= 50 THEN 1
                WHEN total_spent > 50 AND total_spent <= 100 THEN 2
                WHEN total_spent > 100 AND total_spent <= 200 THEN 3
                WHEN total_spent > 200 AND total_spent <= 500 THEN 4
                WHEN total_spent > 500 AND total_spent <= 1000 THEN 5
                WHEN total_spent > 1000 THEN 6 END AS band_order
    FROM b),
bands(band, band_order) AS (
    VALUES ('0-50', 1), ('51-100', 2), ('101-200', 3), ('201-500', 4), ('501-1000', 5), ('1000+', 6))
SELECT band, band_order::INT AS band_order,
       (SELECT count(*) FROM banded WHERE banded.band_order = bands.band_order)::BIGINT AS customers
FROM bands
