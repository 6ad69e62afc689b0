WITH states AS (
    SELECT
        sales_document, sales_document_item, changed_at, change_id, change_type,
        [CASE WHEN change_type IS DISTINCT FROM 'D' THEN clean_text(raw) END FOR raw IN [
            document_type, order_date, company_code, sales_organization, distribution_channel, sold_to_customer,
            material_id, order_priority, payment_terms, incoterms, order_quantity, net_unit_price, discount_pct
        ]] AS texts
    FROM (FROM erp_orders UNION ALL BY NAME FROM erp_order_changes)
), steps AS (
    SELECT *, lag(texts) OVER (
        PARTITION BY sales_document, sales_document_item ORDER BY changed_at NULLS FIRST, change_id
    ) AS texts_before
    FROM (
        FROM states
        QUALIFY row_number() OVER (PARTITION BY sales_document, sales_document_item, change_id ORDER BY texts) = 1
    )
)
FROM (
    SELECT
        change_id,
        unnest([
            'document_type', 'order_date', 'company_code', 'sales_organization', 'distribution_channel',
            'sold_to_customer', 'material_id', 'order_priority', 'payment_terms', 'incoterms', 'order_quantity',
            'net_unit_price', 'discount_pct'
        ]) AS column_name,
        sales_document, sales_document_item, changed_at, change_type,
        unnest(texts_before) AS old_value, unnest(texts) AS new_value
    FROM steps
    WHERE change_id IS NOT NULL
)
WHERE CASE
    WHEN column_name = 'order_date' THEN read_date(old_value) IS DISTINCT FROM read_date(new_value)
    WHEN column_name = 'discount_pct' THEN coalesce(read_number(old_value), 0) <> coalesce(read_number(new_value), 0)
    WHEN column_name IN ('order_quantity', 'net_unit_price')
        THEN read_number(old_value) IS DISTINCT FROM read_number(new_value)
    ELSE old_value IS DISTINCT FROM new_value
END
