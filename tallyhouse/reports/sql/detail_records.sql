-- uses: export_detail_csv
SELECT rank() OVER (ORDER BY full_date, sales_id, sales_document_item) AS row_no, * RENAME (full_date AS order_date)
FROM export_detail_csv
