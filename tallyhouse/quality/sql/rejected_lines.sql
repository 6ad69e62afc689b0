SELECT
    *,
    CASE
        WHEN sales_document IS NULL THEN 'no_document'
        WHEN read_date(order_date) IS NULL THEN 'bad_date'
        WHEN read_number(order_quantity) IS NULL THEN 'bad_quantity'
        WHEN read_number(net_unit_price) IS NULL THEN 'bad_price'
        WHEN read_number(order_quantity) <= 0 THEN 'quantity_range'
        WHEN read_number(net_unit_price) < 0 THEN 'price_range'
        WHEN read_number(discount_pct) NOT BETWEEN 0 AND 1 THEN 'discount_range'
    END AS reason
FROM erp_orders
WHERE reason IS NOT NULL
