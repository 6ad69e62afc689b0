-- One row for every field of the four extracts, as text.
SELECT 'erp_orders' AS extract_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_orders) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'erp_customers', * FROM erp_customers UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'erp_materials', * FROM erp_materials UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'erp_fulfillment', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_fulfillment) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
