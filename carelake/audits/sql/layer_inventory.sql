SELECT 'Bronze' AS layer, 'pcc_residents' AS table_name, count(*) AS row_count FROM pcc_residents
UNION ALL SELECT 'Bronze', 'pcc_incidents', count(*) FROM pcc_incidents
UNION ALL SELECT 'Bronze', 'pcc_care_history', count(*) FROM pcc_care_history
UNION ALL SELECT 'Bronze', 'yardi_units', count(*) FROM yardi_units
UNION ALL SELECT 'Bronze', 'yardi_leases', count(*) FROM yardi_leases
UNION ALL SELECT 'Bronze', 'adp_shifts', count(*) FROM adp_shifts
UNION ALL SELECT 'Bronze', 'gbp_reviews', count(*) FROM gbp_reviews
UNION ALL SELECT 'Bronze', 'hubspot_leads', count(*) FROM hubspot_leads
UNION ALL SELECT 'Silver', 'pcc_residents', count(*) FROM residents
UNION ALL SELECT 'Silver', 'pcc_incidents', count(*) FROM incidents
UNION ALL SELECT 'Silver', 'pcc_care_history', count(*) FROM care_history
UNION ALL SELECT 'Silver', 'yardi_units', count(*) FROM units
UNION ALL SELECT 'Silver', 'yardi_leases', count(*) FROM leases
UNION ALL SELECT 'Silver', 'adp_shifts', count(*) FROM shifts
UNION ALL SELECT 'Silver', 'gbp_reviews', count(*) FROM reviews
UNION ALL SELECT 'Silver', 'hubspot_leads', count(*) FROM leads
UNION ALL SELECT 'Gold', 'dim_community', count(*) FROM dim_community
UNION ALL SELECT 'Gold', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'Gold', 'dim_resident', count(*) FROM dim_resident
UNION ALL SELECT 'Gold', 'dim_unit', count(*) FROM dim_unit
UNION ALL SELECT 'Gold', 'dim_care_level', count(*) FROM dim_care_level
UNION ALL SELECT 'Gold', 'fact_resident_month', count(*) FROM fact_resident_month
UNION ALL SELECT 'Gold', 'fact_incident', count(*) FROM fact_incident
UNION ALL SELECT 'Gold', 'fact_lease', count(*) FROM fact_lease
UNION ALL SELECT 'Gold', 'fact_shift', count(*) FROM fact_shift
UNION ALL SELECT 'Gold', 'fact_review', count(*) FROM fact_review
UNION ALL SELECT 'Gold', 'fact_lead', count(*) FROM fact_lead
UNION ALL SELECT 'Gold', 'fact_unit_snapshot', count(*) FROM fact_unit_snapshot
