-- Each address with its nearest road, by comparing it with every segment.
WITH ellipsoid AS (
    SELECT 1 / 298.257223563::DOUBLE AS f, f / (2 - f) AS n, sqrt(f * (2 - f)) AS e,
        0.9996::DOUBLE * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
        [n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180,
         13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440,
         61 * n ^ 3 / 240 - 103 * n ^ 4 / 140,
         49561 * n ^ 4 / 161280] AS series
), nodes AS (
    SELECT id, tags,
        sinh(atanh(sin(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS t,
        atan2(t, cos(radians(lon - 15))) AS xi,
        atanh(sin(radians(lon - 15)) / sqrt(1 + t * t)) AS eta,
        series, radius
    FROM osm_nodes, ellipsoid
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), positions AS (
    SELECT id, tags,
        500000 + radius * (eta + list_sum(
            [a * cos(2 * j * xi) * sinh(2 * j * eta) FOR a, j IN series])) AS x,
        radius * (xi + list_sum([a * sin(2 * j * xi) * cosh(2 * j * eta) FOR a, j IN series])) AS y
    FROM nodes
), ways AS (
    SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
), vertices AS (
    SELECT id AS way_id, unnest(refs) AS id, generate_subscripts(refs, 1) AS place
    FROM ways WHERE map_contains(tags, 'highway')
), segments AS (
    SELECT way_id, place, x AS x0, y AS y0,
        lead(x) OVER along - x AS dx, lead(y) OVER along - y AS dy
    FROM vertices JOIN positions USING (id)
    WINDOW along AS (PARTITION BY way_id ORDER BY place)
    QUALIFY dx != 0 OR dy != 0
), near AS (
    SELECT id AS node_id, way_id, place,
        least(greatest(((x - x0) * dx + (y - y0) * dy) / (dx * dx + dy * dy), 0), 1) AS share,
        x0 + share * dx AS qx, y0 + share * dy AS qy,
        sqrt((x - qx) ^ 2 + (y - qy) ^ 2) AS distance
    FROM positions, segments
    WHERE map_contains(tags, 'addr:housenumber') OR map_contains(tags, 'addr:street')
    QUALIFY distance <= min(distance) OVER (PARTITION BY id) + 0.001
)
SELECT node_id, way_id, distance, qx AS x, qy AS y
FROM near
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY way_id, distance, place) = 1
