-- uses: valid_orders
SELECT
    previous + 1 AS first_missing,
    sales_document - 1 AS last_missing,
    sales_document - previous - 1 AS missing_documents
FROM (SELECT sales_document, lag(sales_document) OVER (ORDER BY sales_document) AS previous FROM valid_orders)
WHERE sales_document - previous > 1
