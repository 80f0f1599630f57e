WITH RECURSIVE links AS (
    SELECT actor_a AS actor, nullif(actor_b, actor_a) AS opponent FROM sides WHERE actor_a IS NOT NULL
    UNION SELECT actor_b, nullif(actor_a, actor_b) FROM sides WHERE actor_b IS NOT NULL
), reach AS (
    SELECT actor, actor AS member FROM links
    UNION SELECT reach.actor, opponent FROM reach JOIN links ON links.actor = member WHERE opponent IS NOT NULL
)
SELECT actor, min(member) AS network, count(DISTINCT member) AS network_size, opponents
FROM reach JOIN (SELECT actor, count(opponent) AS opponents FROM links GROUP BY actor) USING (actor)
GROUP BY actor, opponents
