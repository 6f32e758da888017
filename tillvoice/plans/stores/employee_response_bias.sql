SELECT store_id, count(*) AS responses, count(*) FILTER (by_staff) AS staff_responses,
       count(DISTINCT customer_tax_id) FILTER (by_staff) AS staff_members,
       avg(class_value) AS nps, avg(class_value) FILTER (NOT by_staff) AS nps_without_staff
FROM (
    SELECT *, EXISTS (FROM order_lines WHERE exclusive_physical.employee_cpf = customer_tax_id)
        AS by_staff
    FROM rated_responses
    WHERE store_id IS NOT NULL
)
GROUP BY store_id
HAVING staff_responses > 0
