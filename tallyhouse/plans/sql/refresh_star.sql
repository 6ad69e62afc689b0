-- uses: fact_sales, dim_date
SELECT
    'dim_customer' AS table_name, count(*) AS row_count, count(DISTINCT customer_key) AS key_count,
    min(customer_key) AS min_key, max(customer_key) AS max_key,
    (SELECT coalesce(sum(amount), 0) FROM fact_sales JOIN dim_customer USING (customer_key)) AS revenue
FROM dim_customer
UNION ALL
SELECT 'dim_product', count(*), count(DISTINCT product_key), min(product_key), max(product_key),
    (SELECT coalesce(sum(amount), 0) FROM fact_sales JOIN dim_product USING (product_key))
FROM dim_product
UNION ALL
SELECT 'dim_date', count(*), count(DISTINCT date_key), min(date_key), max(date_key),
    (SELECT coalesce(sum(amount), 0) FROM fact_sales JOIN dim_date USING (date_key))
FROM dim_date
UNION ALL
SELECT 'fact_sales', count(*), count(DISTINCT sales_id), min(sales_id), max(sales_id), coalesce(sum(amount), 0)
FROM fact_sales
