SELECT DISTINCT ON (customer_id)
    customer_id, coalesce(customer_last_modification, customer_registration_date) AS version_time,
    brand, customer_cpf, customer_cnpj, customer_gender, customer_birth_date
FROM customer_profiles
ORDER BY ALL DESC NULLS LAST
