WITH valid AS ({{parts/valid_requests}}),
sent AS (FROM ({{parts/request_values}}) JOIN valid USING (request_id)),
expected AS (SELECT unnest(feature_names) AS feature, true AS known FROM ({{parts/latest_model}}))
SELECT feature, count(known) > 0 AS in_model, count(request_id) AS request_count,
       request_count / (SELECT nullif(count(*), 0) FROM valid) AS request_share,
       min(feature_value) AS min_value, max(feature_value) AS max_value
FROM sent FULL JOIN expected USING (feature) GROUP BY feature
