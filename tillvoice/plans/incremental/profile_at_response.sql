SELECT r.response_id, r.customer_tax_id, r.survey_answered_at, p.valid_from, p.valid_to,
       p.customer_id, p.brand, p.customer_gender,
       CAST(year(r.survey_answered_at) - year(p.customer_birth_date) AS INTEGER) AS age
FROM clean_responses r
LEFT JOIN (
    SELECT response_id, h.*, 1 = row_number() OVER (
        PARTITION BY response_id ORDER BY valid_from DESC, customer_id DESC
    ) AS began_last
    FROM clean_responses
    JOIN profile_history h
        ON coalesce(customer_cnpj, customer_cpf) = customer_tax_id
       AND valid_from <= survey_answered_at
) p ON p.response_id = r.response_id AND r.survey_answered_at < coalesce(p.valid_to, 'infinity')
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.response_id
    ORDER BY p.began_last DESC, p.valid_to DESC NULLS FIRST, p.valid_from DESC, p.customer_id DESC
)
