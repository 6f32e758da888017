SELECT table_name, entry.key AS check_name, total_rows, CAST(entry.value AS BIGINT) AS failed_rows
FROM (
    SELECT 'survey_responses' AS table_name, count(*) AS total_rows, unnest(map_entries(MAP {
        'repeated_row': count(*) - count(DISTINCT t),
        'no_answer_time': count(*) - count(survey_answered_at),
        'score_range': count(*) FILTER (score < 0 OR score > 10),
        'unknown_class':
            count(*) FILTER (classification NOT IN ('detractor', 'neutral', 'promoter')),
        'class_score_conflict': count(*) FILTER (
            score BETWEEN 0 AND 10
            AND CASE classification WHEN 'detractor' THEN score > 6 WHEN 'promoter' THEN score < 9
                                    WHEN 'neutral' THEN score NOT IN (7, 8) END),
        'answered_before_order': count(*) FILTER (survey_answered_at < order_created_at)
    })) AS entry
    FROM survey_responses t
    UNION ALL
    SELECT 'order_lines', count(*), unnest(map_entries(MAP {
        'repeated_row': count(*) - count(DISTINCT t),
        'no_order_id': count(*) - count(order_id),
        'no_order_date': count(*) - count(order_date),
        'no_value': count(*) - count(line_value),
        'no_tax_id': count(*) - count(tax_id),
        'cpf_format': count(*) FILTER (NOT regexp_full_match(customer_cpf, '[0-9]{11}'))
    }))
    FROM keyed_lines t
    UNION ALL
    SELECT 'customer_profiles', count(*), unnest(map_entries(MAP {
        'repeated_row': count(*) - count(DISTINCT t),
        'cnpj_format': count(*) FILTER (NOT regexp_full_match(customer_cnpj, '[0-9]{14}')),
        'future_birth': count(*) FILTER (customer_birth_date > DATE '2026-12-31')
    }))
    FROM customer_profiles t
    UNION ALL
    SELECT 'dim_store', count(*), {'key': 'no_region', 'value': count(*) - count(region_id)}
    FROM dim_store
    UNION ALL
    SELECT 'reason_mapping', count(*),
           {'key': 'repeated_row', 'value': count(*) - count(DISTINCT t)}
    FROM reason_mapping t
)
