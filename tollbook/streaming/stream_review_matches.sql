SELECT released.id, released.batch, revision.api_version, revision.withdrawn,
       (epoch_us(revision.revised_at) - epoch_us(released.landed_at)) // 3600000000 AS wait_hours
FROM releases released
LEFT JOIN revisions revision ON revision.id = released.id
    AND revision.revised_at BETWEEN released.landed_at AND released.landed_at + INTERVAL 365 DAY
