SELECT customer_cpf, coalesce(customer_cnpj, customer_cpf) AS tax_id, brand, customer_id,
       customer_gender, customer_birth_date, customer_last_modification AS last_modified
FROM (
    SELECT * FROM customer_profiles
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_cpf
        ORDER BY coalesce(customer_last_modification, customer_registration_date) DESC,
                 customer_id DESC, brand DESC, customer_cnpj DESC, customer_gender DESC,
                 customer_birth_date DESC, customer_last_modification DESC,
                 customer_registration_date DESC
    )
)
WHERE brand IS NOT NULL AND tax_id IS NOT NULL
QUALIFY last_modified = max(last_modified) OVER (PARTITION BY brand, tax_id)
