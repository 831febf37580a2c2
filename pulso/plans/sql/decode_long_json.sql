-- long-record arrays as dated values per variable, header record skipped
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
)
SELECT * FROM d
