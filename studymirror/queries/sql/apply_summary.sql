-- Requests per stored table and operation.
WITH components(component, text_column) AS (
    VALUES ('core', 'core_study_record'), ('derived', 'derived_section_norm_json')
)
SELECT upper(component) || ' TABLE CHANGES' AS table_name, operation_type, record_count
FROM (
    SELECT component, operation_type, count(*) AS record_count
    FROM pending_upserts JOIN components ON list_contains(columns_to_update, text_column)
    GROUP BY ALL
    UNION ALL
    SELECT component, 'DELETIONS', (SELECT count(*) FROM pending_deletions) FROM components
)
