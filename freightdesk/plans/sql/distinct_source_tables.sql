-- Source tables of the mapping, trimmed of spaces.
SELECT DISTINCT trim(src_table) AS src_table FROM field_rules
