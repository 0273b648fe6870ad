-- uses: scan_quarter_range
SELECT year, quarter, count(*) AS n_rows, sum(current_actual_upb) AS upb
FROM scan_quarter_range
GROUP BY ALL
