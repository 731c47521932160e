-- The documents that the run stores, each with the one report that its order gains.
-- uses: accepted_document
SELECT *, 1 AS new_reports FROM accepted_document
