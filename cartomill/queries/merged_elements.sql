-- The elements that remain once the edit feed is merged into the element tables.
WITH versions (element_type, id, version, source, action, tags, n_refs, lon, lat) AS (
    SELECT 'node', id, version, 'stored', 'keep', tags, NULL, lon, lat FROM osm_nodes
    UNION ALL
    SELECT 'way', id, version, 'stored', 'keep', tags, len(refs), NULL, NULL FROM osm_ways
    UNION ALL
    SELECT 'relation', id, version, 'stored', 'keep', tags, len(members), NULL, NULL FROM osm_relations
    UNION ALL
    SELECT element_type, id, version, 'feed', action, tags, coalesce(len(refs), len(members)), lon, lat
    FROM osm_changes
),
winners AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC, source = 'feed') = 1
)
SELECT
    element_type,
    id,
    version,
    source,
    coalesce(cardinality(tags), 0)::INTEGER AS n_tags,
    if(element_type = 'node', NULL, coalesce(n_refs, 0))::INTEGER AS n_refs,
    lon,
    lat
FROM winners
WHERE action <> 'delete'
