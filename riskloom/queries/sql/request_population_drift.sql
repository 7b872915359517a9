WITH models AS ({{parts/latest_model}}),
edges AS ({{parts/feature_edges}}),
requests AS (
  SELECT DISTINCT request_id, make_timestamp(epoch_us(received_at))::DATE AS request_day
  FROM scoring_requests JOIN ({{parts/valid_requests}}) USING (request_id)
),
-- Rows without a day are the labelled customers'.
features AS (
  SELECT request_day, feature, coalesce(feature_value, 0) AS x
  FROM (SELECT *, unnest((SELECT list(feature) FROM edges)) AS feature FROM requests)
  LEFT JOIN ({{parts/request_values}}) USING (request_id, feature)
  UNION ALL SELECT NULL, feature, feature_value FROM ({{parts/labelled_features}})
),
scores AS (
  SELECT request_day, probability
  FROM requests JOIN ({{parts/request_probabilities}}) USING (request_id)
  UNION ALL SELECT NULL, probability FROM ({{parts/labelled_probabilities}})
),
counts AS (
  SELECT request_day, feature AS measure_name, len([e FOR e IN edges IF e < x]) AS bin_no,
         count(*) AS n
  FROM features JOIN edges USING (feature) GROUP BY ALL
  UNION ALL
  SELECT request_day, 'probability', least(9, floor(10 * probability)), count(*)
  FROM scores GROUP BY ALL
),
expected AS (
  FROM (SELECT DISTINCT request_day, measure_name FROM counts WHERE request_day IS NOT NULL)
  JOIN (SELECT measure_name, bin_no, n AS m FROM counts WHERE request_day IS NULL)
  USING (measure_name)
),
shares AS (
  SELECT request_day, measure_name, n,
         (2 * coalesce(n, 0) + 1) / sum(2 * coalesce(n, 0) + 1) OVER measure AS a,
         (2 * coalesce(m, 0) + 1) / sum(2 * coalesce(m, 0) + 1) OVER measure AS e
  FROM (FROM counts WHERE request_day IS NOT NULL)
  FULL JOIN expected USING (request_day, measure_name, bin_no)
  WINDOW measure AS (PARTITION BY request_day, measure_name)
)
SELECT request_day, measure_name, sum(n)::BIGINT AS request_count, count(*)::INTEGER AS bin_count,
       sum((a - e) * ln(a / e)) AS psi
FROM shares GROUP BY request_day, measure_name
