SELECT tax_id, count(*) AS line_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_lines
FROM keyed_lines
WHERE tax_id IS NOT NULL
GROUP BY tax_id
QUALIFY line_estimate >= 0.001 * total_lines
