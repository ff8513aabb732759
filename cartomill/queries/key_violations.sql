-- The ids, fids and source ids that are null or repeated in their table.
WITH stored_keys (table_name, key_column, key_value) AS (
    SELECT 'osm_nodes', 'id', id FROM osm_nodes
    UNION ALL SELECT 'osm_ways', 'id', id FROM osm_ways
    UNION ALL SELECT 'osm_relations', 'id', id FROM osm_relations
    UNION ALL SELECT 'forest', 'fid', fid FROM forest
    UNION ALL SELECT 'water', 'fid', fid FROM water
    UNION ALL SELECT 'building', 'fid', fid FROM building
    UNION ALL SELECT 'highway', 'fid', fid FROM highway
    UNION ALL SELECT 'guidepost', 'fid', fid FROM guidepost
    UNION ALL SELECT 'power_line', 'fid', fid FROM power_line
    UNION ALL SELECT 'forest', 'area_id', area_id FROM forest
    UNION ALL SELECT 'water', 'area_id', area_id FROM water
    UNION ALL SELECT 'building', 'area_id', area_id FROM building
)
SELECT table_name, key_column, key_value, count(*) AS n_rows
FROM stored_keys
GROUP BY table_name, key_column, key_value
HAVING count(*) > 1 OR key_value IS NULL
