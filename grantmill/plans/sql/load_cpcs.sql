SELECT window_end, category, group_id, section_id FROM batch_cpcs
