-- uses: selected_lines
SELECT
    product_category, sum(amount) AS amount,
    row_number() OVER (ORDER BY round(sum(amount), 6) DESC, product_category)::INT AS rank_no
FROM selected_lines
GROUP BY product_category
QUALIFY rank_no <= 10
