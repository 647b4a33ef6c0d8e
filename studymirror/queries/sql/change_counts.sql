-- Upserts per stored table, all upserts, and deletions.
WITH components(component, text_column) AS (
    VALUES ('core', 'core_study_record'), ('derived', 'derived_section_norm_json')
)
SELECT upper(component) || ' UPSERTS' AS type, count(columns_to_update) AS count
FROM components LEFT JOIN pending_upserts ON list_contains(columns_to_update, text_column)
GROUP BY component
UNION ALL VALUES
    ('TOTAL UPSERTS', (SELECT count(*) FROM pending_upserts)),
    ('DELETIONS', (SELECT count(*) FROM pending_deletions))
