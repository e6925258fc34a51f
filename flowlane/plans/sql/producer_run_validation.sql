-- Validity of each load request and the first rule it breaks.
SELECT run_id, copies,
       reason IS NULL AS valid,
       reason IS NULL AND cycles = 0 AS endless,
       reason
FROM (
  SELECT run_id, count(*)::BIGINT AS copies, any_value(cycles) AS cycles,
         CASE WHEN any_value(topic) IS NULL OR NOT regexp_full_match(any_value(topic), '[A-Za-z0-9._-]*') THEN 'topic'
              WHEN any_value("count") < 0 THEN 'count'
              WHEN any_value(cycles) IS NULL OR any_value(cycles) < 0 THEN 'cycles'
         END AS reason
  FROM producer_runs
  GROUP BY run_id
)
