-- uses: fact_sales_fanout, dim_date
WITH lines AS (
    FROM (SELECT 'true' AS side, * FROM fact_sales UNION ALL SELECT 'legacy', * FROM fact_sales_fanout)
    JOIN (SELECT customer_key, customer_segment FROM dim_customer) USING (customer_key)
    JOIN dim_product USING (product_key)
    JOIN dim_date USING (date_key)
    WHERE product_category IS NOT NULL AND customer_segment IS NOT NULL AND distribution_channel IS NOT NULL
), labelled AS (
    SELECT
        *,
        unnest([
            'breakdown', 'top_materials', 'revenue_by_segment', 'revenue_by_channel', 'revenue_by_sales_org',
            'shipping_performance', 'revenue_by_payment_terms', 'monthly_revenue', 'monthly_profit'
        ]) AS report_name,
        unnest([
            product_category, CASE WHEN brand IS NOT NULL THEN material_description END, customer_segment,
            distribution_channel, sales_organization, shipping_mode, payment_terms,
            strftime(full_date, '%b %Y'), strftime(full_date, '%b %Y')
        ]) AS label
    FROM lines
), totals AS (
    SELECT
        side, report_name, label, CASE report_name WHEN 'top_materials' THEN brand END AS shown_brand,
        sum(CASE report_name WHEN 'monthly_profit' THEN profit ELSE amount END) AS figure,
        round_even(avg(shipping_days) FILTER (report_name = 'shipping_performance') * 10, 0) / 10 AS lead_time,
        min(date_key) FILTER (report_name LIKE 'monthly%') AS first_day
    FROM labelled
    WHERE label IS NOT NULL
    GROUP BY ALL
), pages AS (
    SELECT * EXCLUDE (first_day), row_number() OVER (
        PARTITION BY side, report_name ORDER BY first_day, round(figure, 6) DESC, label, shown_brand
    ) AS row_no
    FROM totals
    UNION ALL
    SELECT
        side, 'kpi_overview',
        unnest(['revenue', 'profit', 'discount_amount', 'document_count', 'margin_pct', 'avg_shipping_days']), NULL,
        unnest([
            sum(amount), sum(profit), sum(discount_amount), count(DISTINCT sales_id),
            coalesce(sum(profit) / nullif(sum(amount), 0) * 100, 0), avg(shipping_days)
        ]),
        NULL, unnest([1, 2, 3, 4, 5, 6])
    FROM lines
    GROUP BY side
)
SELECT
    report_name, label, shown_brand AS brand,
    max(figure) FILTER (side = 'true') AS true_value, max(figure) FILTER (side = 'legacy') AS legacy_value,
    max(row_no) FILTER (side = 'true') AS true_row_no, max(row_no) FILTER (side = 'legacy') AS legacy_row_no,
    max(lead_time) FILTER (side = 'true') AS true_shipping_days,
    max(lead_time) FILTER (side = 'legacy') AS legacy_shipping_days
FROM pages
GROUP BY ALL
