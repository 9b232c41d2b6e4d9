-- The column mapping with each fee rule's cost name.
SELECT r.rule_id, r.src_table, r.src_field, r.dst_table, r.dst_field, r.parent_table, r.id_field,
  r.update_field, r.actual_field, r.cost_id, n.cost_name
FROM field_rules r LEFT JOIN cost_names n ON n.cost_id = r.cost_id
