-- uses: selected_lines
SELECT
    metric_name, dimension_name, dimension_value, sum(measure) AS metric_value,
    row_number() OVER (PARTITION BY metric_name, dimension_name ORDER BY round(sum(measure), 6) DESC, dimension_value)
        AS rank_no
FROM selected_lines
UNPIVOT (
    measure FOR metric_name IN (
        amount AS 'Revenue', profit AS 'Profit', quantity AS 'Quantity', discount_amount AS 'Discount Amount'
    )
)
UNPIVOT (
    dimension_value FOR dimension_name IN (
        product_category AS 'Product Category', brand AS 'Brand', material_description AS 'Material',
        customer_country AS 'Country', customer_city AS 'City', customer_segment AS 'Customer Segment',
        distribution_channel AS 'Distribution Channel', sales_organization AS 'Sales Organization',
        payment_terms AS 'Payment Terms'
    )
)
GROUP BY metric_name, dimension_name, dimension_value
