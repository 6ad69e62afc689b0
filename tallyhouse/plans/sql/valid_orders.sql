-- uses: typed_orders
SELECT *
FROM typed_orders
WHERE sales_document IS NOT NULL AND order_date IS NOT NULL
    AND order_quantity > 0 AND net_unit_price >= 0 AND discount_pct BETWEEN 0 AND 1
