SELECT
    o.sales_document,
    unless_missing(document_type) AS document_type,
    o.sales_document_item,
    unless_missing(order_date) AS order_date,
    unless_missing(company_code) AS company_code,
    unless_missing(sales_organization) AS sales_organization,
    unless_missing(distribution_channel) AS distribution_channel,
    unless_missing(o.sold_to_customer) AS sold_to_customer,
    unless_missing(o.material_id) AS material_id,
    unless_missing(COLUMNS([
        'order_priority', 'payment_terms', 'incoterms', 'order_quantity', 'net_unit_price', 'discount_pct',
        'customer_name', 'customer_city', 'customer_country', 'customer_segment', 'customer_group',
        'material_description', 'product_category', 'brand', 'material_group', 'division',
        'requested_delivery_date', 'plant', 'storage_location', 'shipping_condition'
    ]))
FROM erp_orders o
LEFT JOIN erp_customers c ON unless_missing(o.sold_to_customer) IS NOT DISTINCT FROM unless_missing(c.sold_to_customer)
LEFT JOIN erp_materials m ON unless_missing(o.material_id) IS NOT DISTINCT FROM unless_missing(m.material_id)
LEFT JOIN erp_fulfillment f ON o.sales_document = f.sales_document AND o.sales_document_item = f.sales_document_item
