SELECT a.batch AS batch_a, b.batch AS batch_b, count(*) AS shared_events,
       count(*) FILTER (a.deaths <> b.deaths) AS changed_events,
       sum(a.deaths)::BIGINT AS deaths_in_a, sum(b.deaths)::BIGINT AS deaths_in_b
FROM releases a JOIN releases b ON a.id = b.id AND a.batch < b.batch
GROUP BY ALL
