-- Source tables of the mapping plus the entry standing for all of them.
SELECT trim(src_table) AS src_table FROM field_rules UNION SELECT '</>'
