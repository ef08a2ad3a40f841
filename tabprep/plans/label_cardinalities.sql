-- Number of labels of each saved category list.
SELECT position, variable, CAST(len(labels) AS INTEGER) AS n_labels FROM category_lists
