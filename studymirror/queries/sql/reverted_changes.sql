-- Updates whose text equals the one two back and differs from the one before.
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
texts AS (SELECT *, if(deletes, NULL, payload) AS written FROM events)
SELECT change_id, component, nct_id, lag(change_id) OVER history AS undone_change_id,
    (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER history)) // 1000000 AS seconds_between
FROM texts
WINDOW history AS (PARTITION BY component, nct_id ORDER BY changed_at, change_id)
QUALIFY operation_type = 'UPDATE'
    AND written = lag(written, 2) OVER history AND written <> lag(written) OVER history
