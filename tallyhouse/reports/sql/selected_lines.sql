-- uses: sales_view
SELECT * FROM sales_view
WHERE product_category IS NOT NULL AND customer_segment IS NOT NULL AND distribution_channel IS NOT NULL
