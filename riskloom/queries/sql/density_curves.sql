WITH series AS ({{parts/series}}),
ranges AS (
  SELECT series_name, count(*) AS n, min(x) AS low, max(x) AS high,
         stddev_samp(x) * pow(count(*), -0.2) AS bandwidth
  FROM series GROUP BY series_name HAVING min(x) < max(x)
),
grid AS (
  SELECT *, low + (high - low) * (point_no - 1) / 199 AS grid_x
  FROM (SELECT *, unnest(range(1, 201))::INTEGER AS point_no FROM ranges)
),
curves AS (
  SELECT series_name, point_no, grid_x, bandwidth, n * (high - low) / 50 AS scale,
         avg(exp(-0.5 * pow((grid_x - x) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS height
  FROM grid JOIN series USING (series_name) GROUP BY ALL
)
SELECT series_name, point_no, grid_x, bandwidth,
       CASE WHEN height < 1e-30 THEN 0 ELSE height END AS density, density * scale AS scaled_density
FROM curves
