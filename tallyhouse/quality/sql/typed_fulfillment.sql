SELECT
    sales_document,
    sales_document_item,
    read_date(requested_delivery_date) AS requested_delivery_date,
    clean_text(COLUMNS(['plant', 'storage_location', 'shipping_condition']))
FROM erp_fulfillment
