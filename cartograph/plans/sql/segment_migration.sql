-- segment migration: DuckDB statement over the source tables as views.
WITH ev AS (
    SELECT DISTINCT event_time, event_type, product_id,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
    FROM shop_events),
moments AS (
    SELECT TIMESTAMP '2022-12-31 00:00:00' AS moment UNION ALL SELECT TIMESTAMP '2023-02-28 00:00:00'),
prof AS (
    SELECT moment, user_id, count(*) AS purchase_count, sum(price::DECIMAL(20,6))::DOUBLE AS total_spent,
           floor(date_diff('microsecond', max(event_time), moment) / 86400000000) AS days_since_last
    FROM ev JOIN moments ON event_time <= moment
    WHERE event_type = 'purchase' GROUP BY moment, user_id),
limits AS (
    SELECT moment, quantile_cont(total_spent, 0.9) AS t90, quantile_cont(total_spent, 0.7) AS t70
    FROM prof GROUP BY moment),
seg AS (
    SELECT moment, user_id,
           CASE WHEN days_since_last > 365 THEN 'Inactive Customer'
                WHEN purchase_count <= 2 THEN 'New Customer'
                WHEN total_spent >= t90 THEN 'Platinum Customer'
                WHEN total_spent >= t70 THEN 'Gold Customer'
                ELSE 'Silver Customer' END AS segment
    FROM prof JOIN limits USING (moment))
SELECT before.segment AS from_segment, later.segment AS to_segment, count(*)::BIGINT AS customers
FROM (SELECT * FROM seg WHERE moment = TIMESTAMP '2023-02-28 00:00:00') AS later
LEFT JOIN (SELECT * FROM seg WHERE moment = TIMESTAMP '2022-12-31 00:00:00') AS before
    ON before.user_id IS NOT DISTINCT FROM later.user_id
GROUP BY before.segment, later.segment
