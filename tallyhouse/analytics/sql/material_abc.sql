-- uses: clean_lines
SELECT
    *,
    CASE
        WHEN cumulative_share IS NULL THEN 'C'
        WHEN lag(cumulative_share, 1, 0) OVER (ORDER BY rank_no) < 0.8 THEN 'A'
        WHEN lag(cumulative_share, 1, 0) OVER (ORDER BY rank_no) < 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        *,
        row_number() OVER ranking AS rank_no,
        sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_share
    FROM (SELECT material_id, sum(amount) AS revenue FROM clean_lines WHERE material_id IS NOT NULL GROUP BY ALL)
    WINDOW ranking AS (ORDER BY round(revenue, 6) DESC, material_id)
)
