-- uses: clean_lines
SELECT
    row_number() OVER (ORDER BY material_id, material_description, product_category, brand, material_group, division)
        AS product_key,
    *
FROM (
    SELECT DISTINCT material_id, material_description, product_category, brand, material_group, division
    FROM clean_lines
)
