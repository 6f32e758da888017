SELECT
    CAST(date_trunc('month', ref_date) AS DATE) AS month,
    count(*) AS responses,
    count(*) FILTER (has_store) AS with_store,
    count(*) FILTER (has_order) AS with_order,
    count(customer_tax_id) AS with_tax_id,
    count(*) FILTER (is_current) AS with_profile,
    count(*) FILTER (is_cpf AND NOT is_current) AS profile_dropped,
    count(*) FILTER (is_cut AND NOT is_cpf AND NOT is_current) AS company_id_cut
FROM (
    SELECT
        *,
        EXISTS (FROM dim_store s WHERE s.store_id = r.store_id) AS has_store,
        EXISTS (FROM order_lines WHERE order_id = external_id) AS has_order,
        EXISTS (FROM current_profiles WHERE tax_id = customer_tax_id) AS is_current,
        EXISTS (FROM customer_profiles WHERE customer_cpf = customer_tax_id) AS is_cpf,
        EXISTS (FROM customer_profiles
                WHERE length(customer_cnpj) > 11 AND left(customer_cnpj, 11) = customer_tax_id)
            AS is_cut
    FROM clean_responses r
)
GROUP BY month
