-- uses: typed_lines
SELECT DISTINCT
    *,
    strftime(order_date, '%Y%m%d')::INT AS date_key,
    order_quantity * net_unit_price AS gross_amount,
    gross_amount * discount_pct AS discount_amount,
    gross_amount - discount_amount AS amount,
    round_even(net_unit_price * 0.58::DOUBLE * 100, 0) / 100 AS unit_cost,
    order_quantity * unit_cost AS cost_amount,
    amount - cost_amount AS profit,
    (CASE WHEN requested_delivery_date < order_date THEN 0 ELSE requested_delivery_date - order_date END)::INT
        AS shipping_days
FROM typed_lines
WHERE sales_document IS NOT NULL AND order_date IS NOT NULL
    AND order_quantity > 0 AND net_unit_price >= 0 AND discount_pct BETWEEN 0 AND 1
