-- The derived table after the pending change set.
WITH candidates AS (
    SELECT nct_id, derived_section_norm_json, false AS is_new FROM studies_derived
    UNION ALL
    SELECT nct_id, derived_section_norm_json, true FROM pending_upserts
    WHERE list_contains(columns_to_update, 'derived_section_norm_json')
)
SELECT DISTINCT ON (nct_id) nct_id, derived_section_norm_json
FROM candidates ANTI JOIN pending_deletions USING (nct_id)
WHERE nct_id IS NOT NULL
ORDER BY nct_id, is_new DESC, derived_section_norm_json DESC NULLS LAST
