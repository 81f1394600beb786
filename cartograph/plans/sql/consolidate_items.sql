-- consolidate items: DuckDB statement over the source tables as views.
WITH cat AS (
    SELECT product_id,
           max(CAST(NULLIF(category_id, 'NaN') AS DECIMAL(38,0))) AS category_id,
           max(NULLIF(category_code, 'NaN')) AS category_code,
           max(NULLIF(brand, 'NaN')) AS brand
    FROM catalog_rows GROUP BY product_id)
SELECT * FROM cat
