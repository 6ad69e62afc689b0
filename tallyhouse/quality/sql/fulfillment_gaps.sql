SELECT
    sales_document, sales_document_item, 'erp_orders' AS found_in, count(*) AS row_count,
    EXISTS (FROM erp_fulfillment f WHERE f.sales_document = o.sales_document) AS document_in_other
FROM erp_orders o
ANTI JOIN erp_fulfillment USING (sales_document, sales_document_item)
WHERE sales_document IS NOT NULL
GROUP BY sales_document, sales_document_item
UNION ALL
SELECT
    sales_document, sales_document_item, 'erp_fulfillment', count(*),
    EXISTS (FROM erp_orders o WHERE o.sales_document = f.sales_document)
FROM erp_fulfillment f
ANTI JOIN erp_orders USING (sales_document, sales_document_item)
GROUP BY sales_document, sales_document_item
