-- Every policy list that a branch sent. No path is in both tables.
SELECT * FROM policy_files
UNION ALL BY NAME
SELECT * FROM branch_files
