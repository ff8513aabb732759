-- The other guideposts that each one's square symbol touches, by comparing all pairs.
WITH coordinates AS (
    -- The eight bytes of each coordinate of a WKB point, most significant first.
    SELECT DISTINCT fid, axis,
        [substr(hex(geom), 11 + 16 * axis + 2 * byte, 2) FOR byte IN range(8)] AS stored,
        array_to_string(if(hex(geom) LIKE '01%', list_reverse(stored), stored), '') AS digits
    FROM guidepost, (VALUES (0), (1)) AS axes (axis)
    WHERE geom IS NOT NULL
), points AS (
    SELECT fid,
        any_value(unhex(digits)::BIT::DOUBLE) FILTER (axis = 0) AS x,
        any_value(unhex(digits)::BIT::DOUBLE) FILTER (axis = 1) AS y
    FROM coordinates GROUP BY fid HAVING isfinite(x)
)
SELECT own.fid, symbol_size, count(*) - 1 AS n_others
FROM points AS own, points AS other, (VALUES (50), (200), (1000)) AS sizes (symbol_size)
WHERE greatest(abs(own.x - other.x), abs(own.y - other.y)) <= symbol_size
GROUP BY ALL
