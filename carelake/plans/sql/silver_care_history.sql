SELECT * FROM care_history
