SELECT
    sales_document,
    CASE WHEN change_type <> 'D' THEN document_type END AS document_type,
    sales_document_item,
    CASE WHEN change_type <> 'D' THEN COLUMNS([
        'order_date', 'company_code', 'sales_organization', 'distribution_channel', 'sold_to_customer', 'material_id',
        'order_priority', 'payment_terms', 'incoterms', 'order_quantity', 'net_unit_price', 'discount_pct'
    ]) END,
    change_id AS last_change_id,
    changed_at AS last_changed_at,
    change_type = 'D' AS is_deleted,
    count(*) OVER (PARTITION BY sales_document, sales_document_item) AS change_count
FROM (SELECT DISTINCT * FROM erp_order_changes)
QUALIFY row_number() OVER (
    PARTITION BY sales_document, sales_document_item ORDER BY changed_at DESC, change_id DESC
) = 1
