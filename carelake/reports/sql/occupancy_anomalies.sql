SELECT * EXCLUDE (occupancy_rate_pct), occupied_residents - total_units AS excess_residents, occupancy_rate_pct
FROM occupancy_rates WHERE occupied_residents > total_units
