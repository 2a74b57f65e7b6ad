SELECT * FROM level_transitions
