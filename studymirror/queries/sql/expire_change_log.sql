-- The changes that states from 2025-10-01 on need.
WITH components(component, text_column) AS (
    VALUES ('core', 'core_study_record'), ('derived', 'derived_section_norm_json')
),
changes AS (SELECT DISTINCT * FROM change_log WHERE nct_id IS NOT NULL),
events AS (
    SELECT *, operation_type = 'DELETE' AS deletes,
        if(component = 'core', core_study_record, derived_section_norm_json) AS payload
    FROM changes JOIN components
        ON operation_type = 'DELETE' OR list_contains(columns_to_update, text_column)
),
present AS (
    FROM events WHERE changed_at < TIMESTAMP '2025-10-01'
    QUALIFY NOT deletes AND 1 = row_number()
        OVER (PARTITION BY component, nct_id ORDER BY changed_at DESC, change_id DESC)
)
SELECT change_id, nct_id, 'baseline' AS reason FROM present
UNION
SELECT change_id, nct_id, 'recent' FROM changes WHERE changed_at >= TIMESTAMP '2025-10-01'
