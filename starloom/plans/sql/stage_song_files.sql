SELECT * EXCLUDE (all_fit) FROM parsed_songs WHERE all_fit
