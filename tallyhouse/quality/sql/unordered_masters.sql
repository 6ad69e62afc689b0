-- uses: master_ids, ordered_ids, clean_lines
SELECT master_name, id AS master_id, count(o.raw_id) AS rejected_rows
FROM (
    SELECT master_name, id FROM master_ids WHERE id IS NOT NULL
    EXCEPT SELECT 'erp_customers', sold_to_customer FROM clean_lines
    EXCEPT SELECT 'erp_materials', material_id FROM clean_lines
)
LEFT JOIN ordered_ids o USING (master_name, id)
GROUP BY master_name, id
