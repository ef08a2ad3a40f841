-- The stored feature rows, unchanged after a write and reload.
SELECT row_id, label, numeric, categorical FROM feature_rows
