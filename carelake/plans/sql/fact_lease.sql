SELECT * FROM fact_lease
