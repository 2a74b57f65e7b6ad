SELECT * FROM fact_resident_month
