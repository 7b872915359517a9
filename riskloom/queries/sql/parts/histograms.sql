WITH series AS ({{parts/series}}),
ranges AS (
  SELECT series_name, min(x) - (min(x) = max(x))::DOUBLE / 2 AS low,
         max(x) + (min(x) = max(x))::DOUBLE / 2 AS high
  FROM series GROUP BY series_name
),
counts AS (
  SELECT series_name, least(50, floor(50 * (x - low) / (high - low)) + 1)::INTEGER AS bin_no,
         count(*) AS row_count
  FROM series JOIN ranges USING (series_name) GROUP BY ALL
)
SELECT series_name, bin_no, low + (high - low) * (bin_no - 1) / 50 AS bin_low,
       low + (high - low) * bin_no / 50 AS bin_high, coalesce(row_count, 0) AS row_count
FROM (SELECT *, unnest(range(1, 51))::INTEGER AS bin_no FROM ranges)
LEFT JOIN counts USING (series_name, bin_no)
