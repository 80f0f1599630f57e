WITH RECURSIVE fights AS (
    SELECT DISTINCT id, actor_a, actor_b FROM sides WHERE feed = 'historical' AND actor_a <> actor_b
), links AS (
    SELECT actor, opponent, count(*) AS weight, sum(count(*)) OVER (PARTITION BY actor)::BIGINT AS events
    FROM (SELECT actor_a AS actor, actor_b AS opponent FROM fights UNION ALL SELECT actor_b, actor_a FROM fights)
    GROUP BY actor, opponent
), actors AS (
    SELECT actor, events, 1 / count(*) OVER () AS even_share FROM links GROUP BY actor, events
), scores AS (
    SELECT 0 AS iteration, actor, even_share, even_share AS score FROM actors
    UNION ALL
    SELECT iteration + 1, opponent, even_share, 0.15 * even_share + 0.85 * sum(score * weight / events)
    FROM scores JOIN links USING (actor)
    WHERE iteration < 20
    GROUP BY iteration, opponent, even_share
)
SELECT actor, events, score FROM scores JOIN actors USING (actor) WHERE iteration = 20
