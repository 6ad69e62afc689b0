-- uses: refresh_star, merged_refresh_star
SELECT 'stopped' AS phase, table_name, row_count, key_count, revenue FROM refresh_star
UNION ALL
SELECT 'resumed', table_name, row_count, key_count, revenue FROM merged_refresh_star
