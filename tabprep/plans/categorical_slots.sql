-- Slot of each saved category list in the joined vector, and its arity including the unseen value.
SELECT CAST((SELECT len(numeric) FROM feature_rows LIMIT 1) + position AS INTEGER) AS slot, variable,
       CAST(len(labels) + 1 AS INTEGER) AS arity
FROM category_lists
