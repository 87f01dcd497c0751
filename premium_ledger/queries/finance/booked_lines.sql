-- The live ledger lines with a side and a date, each once.
SELECT DISTINCT * FROM gl_lines
WHERE is_deleted = 0 AND dr_cr IN (1, 2) AND journal_date IS NOT NULL
