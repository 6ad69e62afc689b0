-- uses: clean_lines
SELECT plant, full_date, count(*) AS open_lines, sum(order_quantity) AS open_quantity, sum(amount) AS open_revenue
FROM (
    SELECT plant, order_date + unnest(range(shipping_days))::INT AS full_date, order_quantity, amount
    FROM clean_lines
    WHERE plant IS NOT NULL
)
GROUP BY ALL
