-- The raw export unchanged after a CSV write and read.
SELECT * FROM applicant_train
