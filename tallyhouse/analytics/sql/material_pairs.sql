-- uses: basket_items
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY material_id) AS documents, count(DISTINCT sales_document) OVER () AS baskets
    FROM basket_items
)
SELECT
    a.material_id AS material_a,
    b.material_id AS material_b,
    count(*) AS pair_documents,
    a.documents AS documents_a,
    b.documents AS documents_b,
    count(*) / a.baskets AS support,
    count(*) * a.baskets / (a.documents * b.documents) AS lift
FROM items a
JOIN items b ON a.sales_document = b.sales_document AND a.material_id < b.material_id
GROUP BY material_a, material_b, documents_a, documents_b, a.baskets
HAVING count(*) >= 3
