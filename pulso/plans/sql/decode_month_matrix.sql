-- offence matrices as dated monthly counts
WITH p AS (
  SELECT payload_id, year(fetched_at) AS y, json_extract(body, '$.data[0].listaDados') AS l FROM payloads
  WHERE kind = 'month_matrix_json' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), r AS (
  SELECT payload_id, y, json_extract(l, '$[' || i || ']') AS rec
  FROM p, range(0, CAST(coalesce(json_array_length(l), 0) AS BIGINT)) AS t(i)
), m AS (
  SELECT * FROM (VALUES (1, 'janeiro'), (2, 'fevereiro'), (3, 'marco'), (4, 'abril'), (5, 'maio'), (6, 'junho'),
    (7, 'julho'), (8, 'agosto'), (9, 'setembro'), (10, 'outubro'), (11, 'novembro'), (12, 'dezembro')) v(n, name)
)
SELECT payload_id, rec->'delito'->>'delito' AS offence, make_date(y, n, 1) AS period,
       TRY_CAST(rec->>name AS BIGINT) AS count
FROM r, m
