-- Each account's runs of edits that are at most 30 minutes apart. Times are in UTC.
WITH edits AS (
    SELECT DISTINCT element_type, id, version, uid, make_timestamp(epoch_us(edited_at)) AS moment, lon, lat
    FROM osm_changes
    WHERE uid IS NOT NULL
),
pauses AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY uid ORDER BY moment) AS pause FROM edits
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (WHERE pause > INTERVAL 30 MINUTE) OVER (PARTITION BY uid ORDER BY moment) AS nth
    FROM pauses
)
SELECT
    uid,
    min(moment) AS started_at,
    max(moment) AS ended_at,
    count(*) AS n_edits,
    min(lon) AS min_lon,
    min(lat) AS min_lat,
    max(lon) AS max_lon,
    max(lat) AS max_lat
FROM numbered
GROUP BY uid, nth
