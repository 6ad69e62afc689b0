FROM erp_fulfillment ANTI JOIN erp_fulfillment_changes USING (sales_document, sales_document_item)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, received_at, change_type)
FROM erp_fulfillment_changes
QUALIFY row_number() OVER (
    PARTITION BY sales_document, sales_document_item ORDER BY changed_at DESC, change_id DESC
) = 1 AND change_type <> 'D'
