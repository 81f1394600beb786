-- user avg price box: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
p AS (SELECT * FROM ev WHERE event_type = 'purchase'),
u AS (SELECT user_id, avg(price) AS avg_basket_price FROM p GROUP BY user_id),
q AS (
    SELECT quantile_cont(avg_basket_price, 0.25) AS q1, quantile_cont(avg_basket_price, 0.5) AS med,
           quantile_cont(avg_basket_price, 0.75) AS q3, count(avg_basket_price) AS n
    FROM u),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
bx AS (
    SELECT least((SELECT min(avg_basket_price) FROM u, f WHERE avg_basket_price >= f.lf), q1) AS whisker_low, q1,
           med AS median, q3,
           greatest((SELECT max(avg_basket_price) FROM u, f WHERE avg_basket_price <= f.uf), q3) AS whisker_high
    FROM f WHERE n > 0)
SELECT * FROM bx
