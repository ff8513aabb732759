-- Node edits per UTC day and square kilometre of UTM zone 33N.
WITH edits AS (
    SELECT DISTINCT id, version, action, edited_at, lon, lat FROM osm_changes WHERE element_type = 'node'
),
last_seen AS (
    SELECT id, arg_max(lon, version) AS lon, arg_max(lat, version) AS lat FROM osm_nodes GROUP BY id
),
located AS (
    SELECT
        action,
        edited_at,
        radians(if(action = 'delete', last_seen.lon, edits.lon) - 15) AS turn,
        sin(radians(if(action = 'delete', last_seen.lat, edits.lat))) AS sine,
        sinh(atanh(sine) - 8.18191908426215e-2 * atanh(8.18191908426215e-2 * sine)) AS tangent,
        atan2(tangent, cos(turn)) AS xi,
        atanh(sin(turn) / sqrt(1 + tangent * tangent)) AS eta
    FROM edits LEFT JOIN last_seen USING (id)
),
projected AS (
    SELECT
        action,
        edited_at,
        500000 + 6.364902166165086e6 * (
            eta
            + 8.377318206244698e-4 * cos(2 * xi) * sinh(2 * eta)
            + 7.608527773572307e-7 * cos(4 * xi) * sinh(4 * eta)
            + 1.197645503329453e-9 * cos(6 * xi) * sinh(6 * eta)
        ) AS x,
        6.364902166165086e6 * (
            xi
            + 8.377318206244698e-4 * sin(2 * xi) * cosh(2 * eta)
            + 7.608527773572307e-7 * sin(4 * xi) * cosh(4 * eta)
            + 1.197645503329453e-9 * sin(6 * xi) * cosh(6 * eta)
        ) AS y
    FROM located
    WHERE xi IS NOT NULL
)
SELECT
    make_timestamp(epoch_us(edited_at))::DATE AS edit_date,
    floor(x / 1000)::INTEGER AS tile_x,
    floor(y / 1000)::INTEGER AS tile_y,
    count(*) AS n_edits,
    count(*) FILTER (WHERE action = 'delete') AS n_deletes,
    make_timestamp(epoch_us(max(edited_at))) AS last_edit
FROM projected
GROUP BY edit_date, tile_x, tile_y
