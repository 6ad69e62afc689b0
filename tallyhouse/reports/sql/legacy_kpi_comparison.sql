-- uses: fact_sales_fanout
SELECT
    basis,
    sum(amount) AS revenue,
    sum(profit) AS profit,
    sum(discount_amount) AS discount_amount,
    count(DISTINCT sales_id) AS document_count,
    coalesce(sum(profit) / nullif(sum(amount), 0) * 100, 0) AS margin_pct,
    avg(shipping_days) AS avg_shipping_days
FROM (SELECT 'current' AS basis, * FROM fact_sales UNION ALL SELECT 'legacy', * FROM fact_sales_fanout) f
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
WHERE product_category IS NOT NULL AND customer_segment IS NOT NULL AND f.distribution_channel IS NOT NULL
GROUP BY basis
