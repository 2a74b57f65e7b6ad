SELECT * FROM fact_unit_snapshot
