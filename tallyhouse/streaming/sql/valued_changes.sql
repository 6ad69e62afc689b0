-- Each order change once, with the revenue of its row; null if the row is a delete or invalid.
SELECT
    change_id, changed_at, change_type, sales_document, sales_document_item,
    clean_text(distribution_channel) AS distribution_channel,
    CASE
        WHEN change_type <> 'D' AND read_date(order_date) IS NOT NULL
            AND quantity > 0 AND price >= 0 AND discount BETWEEN 0 AND 1
        THEN quantity * price - quantity * price * discount
    END AS amount
FROM (
    SELECT DISTINCT
        *,
        read_number(order_quantity) AS quantity,
        read_number(net_unit_price) AS price,
        coalesce(read_number(discount_pct), 0) AS discount
    FROM erp_order_changes
)
