WITH commits AS (
  SELECT DISTINCT * FROM ingest_commits
), marks AS (
  SELECT topic, "partition", max(end_offset) AS mark FROM commits GROUP BY ALL
), messages AS (
  SELECT DISTINCT topic, "partition", "offset" FROM flow_messages JOIN marks USING (topic, "partition") WHERE "offset" < mark
), landed AS (
  SELECT m.topic, m."partition", m."offset", count(c.batch_id) AS landings
  FROM messages m LEFT JOIN commits c
    ON c.topic = m.topic AND c."partition" = m."partition" AND c.start_offset <= m."offset" AND m."offset" < c.end_offset
  GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset")
          - row_number() OVER (PARTITION BY topic, "partition", landings ORDER BY "offset") AS run
  FROM landed
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages, landings
FROM numbered WHERE landings <> 1
GROUP BY topic, "partition", landings, run
