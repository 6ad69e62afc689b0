-- uses: sales_view
SELECT *, row_number() OVER (PARTITION BY field_name ORDER BY option_value)::INT AS row_no
FROM (
    SELECT 'year' AS field_name, year::VARCHAR AS option_value FROM sales_view
    UNION SELECT 'product_category', product_category FROM sales_view
    UNION SELECT 'customer_segment', customer_segment FROM sales_view
    UNION SELECT 'distribution_channel', distribution_channel FROM sales_view
)
WHERE option_value IS NOT NULL
