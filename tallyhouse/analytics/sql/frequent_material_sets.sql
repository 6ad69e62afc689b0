-- uses: basket_items
WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT sales_document) AS n FROM basket_items
), contained AS (
    SELECT sales_document, [material_id] AS material_ids FROM basket_items
    UNION ALL
    SELECT c.sales_document, list_append(c.material_ids, i.material_id) AS longer
    FROM contained c
    JOIN basket_items i ON i.sales_document = c.sales_document AND i.material_id > c.material_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT greatest(5, n / 1000) FROM baskets)
)
SELECT
    material_ids, len(material_ids)::INT AS set_size, count(*) AS document_count,
    count(*) / (SELECT n FROM baskets) AS support
FROM contained
WHERE len(material_ids) > 1
GROUP BY material_ids
