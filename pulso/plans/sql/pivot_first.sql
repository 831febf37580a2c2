-- long records pivoted to monthly and twelve-month columns
WITH p AS (
  SELECT payload_id, body FROM payloads
  WHERE kind = 'long_json' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), e AS (
  SELECT payload_id, CAST(i AS INTEGER) AS pos, json_extract(body, '$[' || i || ']') AS r
  FROM p, range(1, CAST(json_array_length(body) AS BIGINT)) AS t(i)
), d AS (
  SELECT payload_id, pos, r->>'D2N' AS variable,
         CASE WHEN regexp_full_match(trim(r->>'D3C'), '\d{6}') THEN CAST(try_strptime(trim(r->>'D3C'), '%Y%m') AS DATE) END AS period,
         CASE WHEN regexp_full_match(trim(r->>'V'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(r->>'V') AS DOUBLE) END AS value
  FROM e
), c AS (
  SELECT *, CASE WHEN lower(variable) LIKE '%12 meses%' OR lower(variable) LIKE '%ano anterior%' THEN 'twelve_month'
                 WHEN lower(variable) LIKE '%mês%' OR lower(variable) LIKE '%mensal%' THEN 'monthly'
                 ELSE variable END AS canonical
  FROM d WHERE period IS NOT NULL
)
SELECT payload_id, period,
       arg_min(value, pos) FILTER (WHERE canonical = 'monthly' AND value IS NOT NULL) AS monthly,
       arg_min(value, pos) FILTER (WHERE canonical = 'twelve_month' AND value IS NOT NULL) AS twelve_month
FROM c GROUP BY payload_id, period
