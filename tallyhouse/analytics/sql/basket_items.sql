-- uses: clean_lines
SELECT DISTINCT sales_document, material_id FROM clean_lines WHERE material_id IS NOT NULL
