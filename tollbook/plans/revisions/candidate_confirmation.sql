SELECT candidate.region, candidate.code_status,
       count(*) FILTER (NOT revision.withdrawn) AS confirmed, count(*) FILTER (revision.withdrawn) AS rejected,
       count(*) FILTER (revision.id IS NULL) AS unreviewed,
       sum(if(NOT revision.withdrawn, candidate.deaths, 0))::BIGINT AS deaths_provisional,
       sum(if(NOT revision.withdrawn, revision.deaths, 0))::BIGINT AS deaths_final
FROM latest_releases candidate LEFT JOIN latest_revisions revision ON candidate.id = revision.id
GROUP BY ALL
