-- uses: extract_cells
SELECT
    extract_name, column_name, count(*) AS row_count, count(*) - count(field) AS missing_count,
    count(DISTINCT field) AS distinct_count, coalesce(sum(length(field)), 0)::BIGINT AS total_chars
FROM (SELECT *, unless_missing(raw) AS field FROM extract_cells)
GROUP BY extract_name, column_name
