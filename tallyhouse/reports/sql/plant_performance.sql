-- uses: selected_lines
SELECT
    plant, count(*) AS line_count, count(DISTINCT sales_id) AS document_count,
    sum(quantity) AS quantity, sum(amount) AS revenue, avg(shipping_days) AS avg_shipping_days,
    row_number() OVER (ORDER BY round(sum(amount), 6) DESC, plant)::INT AS rank_no
FROM selected_lines
WHERE plant IS NOT NULL
GROUP BY plant
