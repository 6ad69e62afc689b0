-- uses: typed_orders, typed_fulfillment
SELECT *
FROM (
    SELECT
        'erp_orders' AS extract_name, sales_document || '/' || sales_document_item AS key_value,
        count(*) AS row_count, count(DISTINCT o) AS version_count
    FROM typed_orders o
    GROUP BY ALL
    UNION ALL
    SELECT 'erp_fulfillment', sales_document || '/' || sales_document_item, count(*), count(DISTINCT f)
    FROM typed_fulfillment f
    GROUP BY ALL
    UNION ALL
    SELECT 'erp_customers', raw_id, count(*), count(DISTINCT c)
    FROM (SELECT unless_missing(sold_to_customer) AS raw_id, clean_text(COLUMNS(*)) FROM erp_customers) c
    GROUP BY ALL
    UNION ALL
    SELECT 'erp_materials', raw_id, count(*), count(DISTINCT m)
    FROM (SELECT unless_missing(material_id) AS raw_id, clean_text(COLUMNS(*)) FROM erp_materials) m
    GROUP BY ALL
)
WHERE key_value IS NOT NULL AND row_count > 1
