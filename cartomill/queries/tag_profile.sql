-- How often each tag key is used, with how many values, and by how many accounts.
WITH versions (element_type, id, version, uid, tags) AS (
    SELECT 'node', id, version, uid, tags FROM osm_nodes
    UNION ALL SELECT 'way', id, version, uid, tags FROM osm_ways
    UNION ALL SELECT 'relation', id, version, uid, tags FROM osm_relations
),
elements AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC) = 1
),
used AS (
    SELECT element_type, uid, unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value
    FROM elements
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY element_type, tag_key, tag_value) AS n_uses FROM used
)
SELECT
    element_type,
    tag_key,
    count(*) AS n_elements,
    count(DISTINCT tag_value) AS n_values,
    count(DISTINCT uid) AS n_accounts,
    first(tag_value ORDER BY n_uses DESC, tag_value) AS top_value
FROM counted
GROUP BY element_type, tag_key
