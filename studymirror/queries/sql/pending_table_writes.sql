-- Whether each table is written, and the version that its commit records.
WITH components(component, text_column) AS (
    VALUES ('core', 'core_study_record'), ('derived', 'derived_section_norm_json')
),
picked AS (
    SELECT version_holder_json ->> '$.derivedSection.miscInfoModule.versionHolder' AS stamp,
        version_holder_json AS envelope
    FROM pending_versions ORDER BY stamp NULLS LAST, envelope LIMIT 1
),
counted AS (
    SELECT 'studies_' || component AS table_name, count(columns_to_update) AS upserts,
        (SELECT count(*) FROM pending_deletions) AS deletions
    FROM components LEFT JOIN pending_upserts ON list_contains(columns_to_update, text_column)
    GROUP BY component
),
decided AS (SELECT *, upserts + deletions > 0 AS should_apply FROM counted)
SELECT *,
    if(should_apply, (SELECT stamp FROM picked), NULL) AS version_holder,
    if(should_apply, (SELECT envelope FROM picked), NULL) AS version_holder_json,
    if(should_apply, '["' || table_name || '"]', NULL) AS tables_updated
FROM decided
