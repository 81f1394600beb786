-- price box: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase'),
q AS (
    SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS med,
           quantile_cont(price, 0.75) AS q3, count(price) AS n
    FROM p),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
bx AS (
    SELECT least((SELECT min(price) FROM p, f WHERE price >= f.lf), q1) AS whisker_low, q1,
           med AS median, q3,
           greatest((SELECT max(price) FROM p, f WHERE price <= f.uf), q3) AS whisker_high
    FROM f WHERE n > 0)
SELECT * FROM bx
