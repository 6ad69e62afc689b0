-- uses: clean_lines, customer_history
SELECT
    year(order_date)::INT AS year,
    past.customer_segment AS segment_then,
    present.customer_segment AS segment_now,
    count(*) AS line_count,
    sum(amount) AS revenue
FROM clean_lines l
LEFT JOIN customer_history past ON past.sold_to_customer = l.sold_to_customer
    AND coalesce(past.valid_from, '-infinity') <= order_date AND coalesce(past.valid_to, 'infinity') > order_date
LEFT JOIN (FROM customer_history WHERE is_current) present ON present.sold_to_customer = l.sold_to_customer
GROUP BY ALL
