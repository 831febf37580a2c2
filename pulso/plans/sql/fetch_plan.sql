WITH asked AS (SELECT unnest(['central_bank', 'stats_office', 'survey_institute', 'auto_makers']) AS source),
months AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS day),
due AS (
  SELECT DISTINCT c.source, k.indicator_id, k.measures, c.release_date AS day
  FROM calendar c JOIN catalog k ON c.source = k.source AND c.event = k.event
  WHERE c.release_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' AND c.source IN (SELECT source FROM asked)),
coded AS (SELECT DISTINCT source, unnest(measures).series_id AS item, day FROM due WHERE source = 'central_bank'),
paged AS (SELECT DISTINCT source, indicator_id AS item, day FROM due WHERE source <> 'central_bank'),
days AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS day)
SELECT source, 'calendar' AS kind, source AS item, day,
       EXISTS (FROM calendar_pages p WHERE p.source = asked.source AND p.status = 200 AND date_trunc('month', p.fetched_at) = day) AS landed
FROM asked, months
UNION ALL
SELECT source, 'series', item, day, EXISTS (FROM observations o WHERE o.series_id = item AND o.fetched_at >= day)
FROM coded WHERE item IS NOT NULL
UNION ALL
SELECT source, 'series', item, day,
       EXISTS (FROM payload_indicators i JOIN payloads p ON p.url = i.url WHERE i.indicator_id = item AND p.status = 200 AND p.fetched_at >= day)
FROM paged
UNION ALL
SELECT 'fuel_importers', 'gap', kind, day,
       EXISTS (FROM payloads p WHERE p.source = 'fuel_importers' AND p.kind = k.kind AND p.status = 200 AND p.fetched_at::DATE = day)
FROM days, (SELECT unnest(['listing_html', 'prose_html']) AS kind) k WHERE isodow(day) < 6
UNION ALL
SELECT 'public_safety', 'offence', region, make_date(y, 1, 1), EXISTS (FROM offence_months m WHERE m.year = y AND m.region = r.region)
FROM (SELECT unnest(range(2022, 2027)) AS y), (SELECT unnest(['estado', 'capital']) AS region) r
