-- frequency histogram: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase'),
b AS (
    SELECT user_id, count(*) AS frequency, sum(price::DECIMAL(20,6))::DOUBLE AS total_spent
    FROM p GROUP BY user_id),
v AS (SELECT frequency::DOUBLE AS x FROM b WHERE frequency <= 40),
r AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx FROM v),
e AS (
    SELECT n, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
           CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
    FROM r),
w AS (SELECT *, (hi - lo) / 5 AS wd FROM e),
binned AS (
    SELECT 1 + (x >= lo + 1 * wd)::INT + (x >= lo + 2 * wd)::INT + (x >= lo + 3 * wd)::INT
             + (x >= lo + 4 * wd)::INT AS bin
    FROM v, w),
bins AS (SELECT range::INT AS bin FROM range(1, 6))
SELECT bins.bin, lo + (bins.bin - 1) * wd AS lo,
       CASE WHEN bins.bin = 5 THEN hi ELSE lo + bins.bin * wd END AS hi,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin)::BIGINT AS customers
FROM bins, w WHERE n > 0
