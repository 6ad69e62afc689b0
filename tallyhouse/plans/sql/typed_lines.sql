-- uses: staging_lines
SELECT
    sales_document,
    clean_text(document_type) AS document_type,
    sales_document_item,
    read_date(order_date) AS order_date,
    clean_text(COLUMNS([
        'company_code', 'sales_organization', 'distribution_channel', 'sold_to_customer', 'material_id',
        'order_priority', 'payment_terms', 'incoterms'
    ])),
    read_number(order_quantity) AS order_quantity,
    read_number(net_unit_price) AS net_unit_price,
    coalesce(read_number(discount_pct), 0) AS discount_pct,
    clean_text(COLUMNS([
        'customer_name', 'customer_city', 'customer_country', 'customer_segment', 'customer_group',
        'material_description', 'product_category', 'brand', 'material_group', 'division'
    ])),
    read_date(requested_delivery_date) AS requested_delivery_date,
    clean_text(COLUMNS(['plant', 'storage_location', 'shipping_condition']))
FROM staging_lines
