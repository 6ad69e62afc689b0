-- uses: selected_lines
SELECT
    row_number() OVER (ORDER BY round(sum(amount), 6) DESC, material_description, brand)::INT AS rank_no,
    material_description, brand, sum(amount) AS revenue
FROM selected_lines
WHERE material_description IS NOT NULL AND brand IS NOT NULL
GROUP BY material_description, brand
QUALIFY rank_no <= 10
