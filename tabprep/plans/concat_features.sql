-- Each stored row's numeric slots followed by its categorical slots.
SELECT row_id, label, list_concat(numeric, categorical) AS features FROM feature_rows
