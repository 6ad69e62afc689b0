-- uses: fact_sales, dim_date
SELECT *, failed_rows = 0 AS passed, check_name NOT IN ('material_id_unique', 'line_unique') AS blocking
FROM (
    SELECT 'customer_key_unique' AS check_name, count(*) AS checked_rows, count(*) FILTER (n > 1) AS failed_rows
    FROM (SELECT count(*) OVER (PARTITION BY customer_key) AS n FROM dim_customer)
    UNION ALL
    SELECT 'product_key_unique', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY product_key) AS n FROM dim_product)
    UNION ALL
    SELECT 'date_key_unique', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY date_key) AS n FROM dim_date)
    UNION ALL
    SELECT 'material_id_unique', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY material_id) AS n FROM dim_product)
    UNION ALL
    SELECT 'line_unique', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY sales_id, sales_document_item) AS n FROM fact_sales)
    UNION ALL
    SELECT 'customer_key_resolves', count(*),
        (SELECT count(*) FROM fact_sales ANTI JOIN dim_customer USING (customer_key))
    FROM fact_sales
    UNION ALL
    SELECT 'product_key_resolves', count(*),
        (SELECT count(*) FROM fact_sales ANTI JOIN dim_product USING (product_key))
    FROM fact_sales
    UNION ALL
    SELECT 'date_key_resolves', count(*),
        (SELECT count(*) FROM fact_sales ANTI JOIN dim_date USING (date_key))
    FROM fact_sales
    UNION ALL
    SELECT 'measures_valid', count(*),
        count(*) FILTER ((quantity > 0 AND unit_price >= 0 AND discount_pct BETWEEN 0 AND 1) IS NOT TRUE)
    FROM fact_sales
)
