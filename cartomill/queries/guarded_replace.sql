-- What each stored layer holds after its raw table has been offered as a replacement.
WITH features (layer, fid, geom) AS (
    SELECT 'forest', fid, geom FROM forest
    UNION ALL SELECT 'water', fid, geom FROM water
    UNION ALL SELECT 'building', fid, geom FROM building
    UNION ALL SELECT 'highway', fid, geom FROM highway
    UNION ALL SELECT 'guidepost', fid, geom FROM guidepost
    UNION ALL SELECT 'power_line', fid, geom FROM power_line
),
per_key AS (
    SELECT layer, fid, count(*) AS n_copies, count(geom) AS n_shapes FROM features GROUP BY layer, fid
),
per_layer AS (
    SELECT
        layer,
        count(*) FILTER (WHERE n_copies > 1 OR fid IS NULL) AS n_bad_keys,
        count(*) FILTER (WHERE n_shapes > 0) AS n_cleaned,
        count(*) FILTER (WHERE n_shapes = 0) AS n_shapeless
    FROM per_key
    GROUP BY layer
)
SELECT
    layer,
    n_bad_keys = 0 AS accepted,
    n_bad_keys,
    n_cleaned + if(n_bad_keys = 0, n_shapeless, 0) AS n_rows,
    if(n_bad_keys = 0, n_shapeless, 0) AS n_null_geom
FROM per_layer
