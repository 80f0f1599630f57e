SELECT region, month, events, delays[(events + 1) // 2] AS median_days,
       delays[(9 * events + 9) // 10] AS p90_days, delays[events] AS max_days
FROM (SELECT region, date_trunc('month', day)::DATE AS month, count(*) AS events,
             list_sort(list((landed_at::DATE - day)::INTEGER)) AS delays
      FROM first_releases WHERE day IS NOT NULL GROUP BY region, month)
