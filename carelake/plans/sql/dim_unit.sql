SELECT * FROM dim_unit
