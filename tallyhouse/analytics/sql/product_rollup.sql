-- uses: clean_lines
SELECT
    *,
    CASE WHEN depth > 0 THEN revenue / nullif(sum(revenue) OVER (
        PARTITION BY depth, [division, product_category, material_group][:depth - 1]
    ), 0) END AS parent_share
FROM (
    SELECT
        (4 - bit_count(grouping(division, product_category, material_group, material_id)))::INT AS depth,
        division, product_category, material_group, material_id, count(*) AS line_count, sum(amount) AS revenue
    FROM clean_lines
    GROUP BY ROLLUP (division, product_category, material_group, material_id)
    HAVING count(*) > 0
)
