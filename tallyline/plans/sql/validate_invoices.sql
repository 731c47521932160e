-- uses: sheet_document
SELECT file_name, line_count, reason FROM sheet_document WHERE kind = 'invoice'
