SELECT source, row_id, community_id, source_file
FROM raw_rows WHERE community_id NOT IN (SELECT community_id FROM communities)
