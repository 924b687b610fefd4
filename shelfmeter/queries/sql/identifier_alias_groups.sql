WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([one, other]) AS source, unnest([other, one]) AS target
    FROM (
        SELECT old_identifier AS one, new_identifier AS other FROM identifier_map_load
        UNION ALL
        SELECT identifier, record FROM dump_rows
    )
    WHERE one <> '' AND other <> ''
),
reached AS (
    -- Only an identifier without a lesser neighbor can be the least of its group.
    SELECT source AS identifier, source AS origin FROM links GROUP BY source HAVING source <= min(target)
    UNION
    SELECT target, origin FROM reached JOIN links ON source = identifier WHERE origin < target
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT identifier, min(origin) AS group_id FROM reached GROUP BY ALL)
