-- Every pairing of a core and a derived row, and the rows without a partner.
SELECT *, md5(core_study_record) AS core_hash, md5(derived_section_norm_json) AS derived_hash
FROM studies_core FULL JOIN studies_derived USING (nct_id)
