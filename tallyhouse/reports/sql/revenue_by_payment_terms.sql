-- uses: metric_by_dimension
SELECT dimension_value AS payment_terms, metric_value AS revenue, rank_no::INT AS rank_no
FROM metric_by_dimension
WHERE metric_name = 'Revenue' AND dimension_name = 'Payment Terms'
