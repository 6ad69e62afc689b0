SELECT
    sales_document, sold_to_customer, order_date,
    lag(sales_document) OVER same AS earlier_document,
    (order_date - lag(order_date) OVER same)::INT AS days_apart,
    len(content) AS content_size,
    list_sum([line.quantity * line.price FOR line IN content]) AS gross_amount
FROM (
    SELECT sales_document, sold_to_customer, min(order_date) AS order_date, list_sort(list(DISTINCT line)) AS content
    FROM (
        SELECT
            sales_document, clean_text(sold_to_customer) AS sold_to_customer, read_date(order_date) AS order_date,
            coalesce(read_number(discount_pct), 0) AS discount,
            {
                material: clean_text(material_id),
                quantity: read_number(order_quantity),
                price: read_number(net_unit_price) + 0.0
            } AS line
        FROM (FROM erp_orders UNION ALL FROM erp_manual_orders)
    )
    WHERE sales_document IS NOT NULL AND sold_to_customer IS NOT NULL AND order_date IS NOT NULL
        AND line.quantity > 0 AND line.price >= 0 AND discount BETWEEN 0 AND 1
    GROUP BY ALL
)
WINDOW same AS (PARTITION BY sold_to_customer, content ORDER BY order_date, sales_document)
QUALIFY days_apart <= 3
