SELECT * FROM fact_shift
