-- The core table after the pending change set.
WITH candidates AS (
    SELECT nct_id, core_study_record, false AS is_new FROM studies_core
    UNION ALL
    SELECT nct_id, core_study_record, true FROM pending_upserts
    WHERE list_contains(columns_to_update, 'core_study_record')
)
SELECT DISTINCT ON (nct_id) nct_id, core_study_record
FROM candidates ANTI JOIN pending_deletions USING (nct_id)
WHERE nct_id IS NOT NULL
ORDER BY nct_id, is_new DESC, core_study_record DESC NULLS LAST
