-- uses: kpi_overview, top_categories, top_materials, monthly_revenue, monthly_profit, shipping_performance
-- uses: revenue_by_segment, revenue_by_channel, revenue_by_sales_org, revenue_by_payment_terms
SELECT
    'kpi_overview' AS report_name,
    unnest([1, 2, 3, 4, 5, 6]) AS row_no,
    unnest(['revenue', 'profit', 'discount_amount', 'document_count', 'margin_pct', 'avg_shipping_days']) AS label,
    NULL::VARCHAR AS brand,
    unnest([revenue, profit, discount_amount, document_count, margin_pct, k.avg_shipping_days]) AS metric_value,
    NULL::DOUBLE AS avg_shipping_days
FROM kpi_overview k
WHERE document_count > 0
UNION ALL SELECT 'breakdown', rank_no, product_category, NULL, amount, NULL FROM top_categories
UNION ALL SELECT 'top_materials', rank_no, material_description, brand, revenue, NULL FROM top_materials
UNION ALL SELECT 'revenue_by_segment', rank_no, customer_segment, NULL, revenue, NULL FROM revenue_by_segment
UNION ALL SELECT 'revenue_by_channel', rank_no, distribution_channel, NULL, revenue, NULL FROM revenue_by_channel
UNION ALL SELECT 'revenue_by_sales_org', rank_no, sales_organization, NULL, revenue, NULL FROM revenue_by_sales_org
UNION ALL SELECT 'revenue_by_payment_terms', rank_no, payment_terms, NULL, revenue, NULL FROM revenue_by_payment_terms
UNION ALL
SELECT 'shipping_performance', rank_no, shipping_mode, NULL, revenue, avg_shipping_days FROM shipping_performance
UNION ALL
SELECT 'monthly_revenue', row_number() OVER (ORDER BY year, month)::INT, period, NULL, amount, NULL FROM monthly_revenue
UNION ALL
SELECT 'monthly_profit', row_number() OVER (ORDER BY year, month)::INT, period, NULL, profit, NULL FROM monthly_profit
