-- one dated row per region, offence and month
WITH u AS (
  SELECT region, offence, make_date(year, m.i, 1) AS period,
         [janeiro, fevereiro, marco, abril, maio, junho, julho, agosto, setembro, outubro, novembro, dezembro][m.i] AS count
  FROM offence_months, range(1, 13) AS m(i)
)
SELECT region, offence, CAST(period AS DATE) AS period, count FROM u
