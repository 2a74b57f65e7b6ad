SELECT * FROM dim_community
