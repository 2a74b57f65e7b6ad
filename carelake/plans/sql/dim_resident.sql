SELECT * FROM dim_resident
