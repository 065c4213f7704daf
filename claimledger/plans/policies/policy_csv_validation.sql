-- uses: checked_policy_lists
SELECT *
FROM checked_policy_lists
WHERE path IN (SELECT path FROM policy_files)
