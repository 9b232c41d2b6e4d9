-- Mapping rows of the statement report source.
SELECT rule_id, src_field, dst_table, dst_field, cost_id FROM field_rules WHERE trim(src_table) = 'SrcTableVPU'
