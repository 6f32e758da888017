SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current,
       brand, customer_cpf, customer_cnpj, customer_gender, customer_birth_date
FROM (
    SELECT *
    FROM (
        SELECT *, coalesce(customer_last_modification, customer_registration_date) AS valid_from,
               (brand, customer_cpf, customer_cnpj, customer_gender, customer_birth_date) AS content
        FROM customer_profiles
        WHERE valid_from IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id, valid_from
            ORDER BY brand DESC, customer_cpf DESC, customer_cnpj DESC, customer_gender DESC,
                     customer_birth_date DESC
        )
    )
    QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
