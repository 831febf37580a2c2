-- fuel gap payloads needed from 2026-12-08 to 2026-12-15
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2026-12-08', TIMESTAMP '2026-12-15', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
), wanted AS (
  SELECT day, kind FROM days, (VALUES ('listing_html'), ('prose_html')) k(kind)
), landed AS (
  SELECT CAST(fetched_at AS DATE) AS day, kind, max(payload_id) AS payload_id FROM payloads
  WHERE source = 'fuel_importers' AND status = 200 GROUP BY ALL
)
SELECT wanted.day, wanted.kind, landed.payload_id IS NOT NULL AS landed, landed.payload_id
FROM wanted LEFT JOIN landed USING (day, kind)
