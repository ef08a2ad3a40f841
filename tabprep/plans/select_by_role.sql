-- The text variables of the line items.
SELECT l_returnflag, l_linestatus FROM lineitem
