WITH dated AS (
    SELECT * FROM history WHERE day IS NOT NULL AND country IS NOT NULL
), battles AS (
    SELECT DISTINCT ON (country, day) * FROM dated WHERE type_of_violence IN (1, 2) ORDER BY id
)
SELECT attack.id, battle.id AS battle_id, (attack.day - battle.day)::INTEGER AS gap_days,
       battle.deaths AS battle_deaths
FROM dated attack ASOF LEFT JOIN battles battle ON attack.country = battle.country AND attack.day > battle.day
WHERE attack.type_of_violence = 3
