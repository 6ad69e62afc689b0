-- uses: requested_lines
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(sum(measure), 6) DESC, dimension_value)::INT AS rank_no,
    metric AS metric_name, dimension AS dimension_name, dimension_value, sum(measure) AS metric_value
FROM (
    SELECT
        request_id,
        coalesce(top_n, 10) AS wanted,
        coalesce(metric_name, 'Revenue') AS metric,
        coalesce(dimension_name, 'Product Category') AS dimension,
        CASE metric
            WHEN 'Revenue' THEN amount WHEN 'Profit' THEN profit
            WHEN 'Quantity' THEN quantity WHEN 'Discount Amount' THEN discount_amount
        END AS measure,
        CASE dimension
            WHEN 'Product Category' THEN product_category WHEN 'Brand' THEN brand
            WHEN 'Material' THEN material_description WHEN 'Country' THEN customer_country
            WHEN 'City' THEN customer_city WHEN 'Customer Segment' THEN customer_segment
            WHEN 'Distribution Channel' THEN distribution_channel WHEN 'Sales Organization' THEN sales_organization
            WHEN 'Payment Terms' THEN payment_terms
        END AS dimension_value
    FROM requested_lines
)
WHERE measure IS NOT NULL AND dimension_value IS NOT NULL AND wanted BETWEEN 5 AND 20
GROUP BY request_id, wanted, metric, dimension, dimension_value
QUALIFY rank_no <= wanted
