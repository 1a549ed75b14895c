SELECT * EXCLUDE (record_no, all_fit) FROM parsed_events WHERE all_fit
