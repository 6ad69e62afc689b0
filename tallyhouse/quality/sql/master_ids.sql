SELECT 'erp_customers' AS master_name, sold_to_customer AS raw_id, clean_text(raw_id) AS id FROM erp_customers
UNION ALL
SELECT 'erp_materials', material_id, clean_text(material_id) FROM erp_materials
