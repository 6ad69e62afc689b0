-- uses: clean_lines, merged_clean_lines
(FROM clean_lines EXCEPT FROM merged_clean_lines)
UNION ALL
(FROM merged_clean_lines EXCEPT FROM clean_lines)
