SELECT id AS collection_id, policy_number, status, coalesce(len(history), 0)::INT AS history_rows,
       coalesce(len(quick_lines), 0)::INT AS quick_line_rows,
       coalesce(len(accruals), 0)::INT AS accrual_rows
FROM collections c
WHERE collection_type IS DISTINCT FROM 1 OR status = 5
   OR EXISTS (FROM gl_transactions t WHERE t.trt_code = 2 AND t.collection_id = c.id)
