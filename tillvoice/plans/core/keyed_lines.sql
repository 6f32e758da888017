-- The order lines with their buyer's tax id.
SELECT
    *,
    coalesce(customer_cpf, customer_cnpj, exclusive_physical.customer_cpf_ame,
             exclusive_physical.employee_cpf) AS tax_id,
    order_line_total_value AS line_value
FROM order_lines
