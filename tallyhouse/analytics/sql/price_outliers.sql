-- uses: clean_lines
WITH priced AS (
    SELECT *, year(order_date) AS year FROM clean_lines WHERE material_id IS NOT NULL AND net_unit_price > 0
)
SELECT
    sales_document, sales_document_item, material_id, order_date, net_unit_price, median_price,
    net_unit_price / median_price AS price_ratio, group_lines
FROM priced
JOIN (
    SELECT
        material_id, year, count(*) AS group_lines,
        list_sort(list(net_unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY material_id, year
) USING (material_id, year)
WHERE group_lines >= 5 AND (net_unit_price > 4 * median_price OR net_unit_price < median_price / 4)
