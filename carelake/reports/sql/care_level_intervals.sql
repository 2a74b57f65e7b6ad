SELECT * FROM level_periods
