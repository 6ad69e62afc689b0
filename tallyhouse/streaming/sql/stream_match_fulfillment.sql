-- uses: valid_orders, typed_fulfillment
SELECT DISTINCT
    sales_document, sales_document_item, order_date, material_id, order_quantity,
    requested_delivery_date, plant, storage_location, shipping_condition,
    (CASE WHEN requested_delivery_date < order_date THEN 0 ELSE requested_delivery_date - order_date END)::INT
        AS shipping_days
FROM valid_orders
JOIN typed_fulfillment USING (sales_document, sales_document_item)
