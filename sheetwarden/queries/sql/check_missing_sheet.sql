-- uses: dataset_sheets
SELECT file_id, s.sheet, dataset_type
FROM dataset_sheets JOIN dataset_specs s USING (dataset_type)
WHERE s.is_required
EXCEPT
SELECT file_id, sheet, dataset_type FROM dataset_sheets
