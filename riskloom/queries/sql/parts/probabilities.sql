-- Needs: models, and inputs (subject, feature, feature_value). Gives each pair's probability.
WITH RECURSIVE
pairs AS (
  SELECT subject, unnest((SELECT list(model_id) FROM models)) AS model_id
  FROM (SELECT DISTINCT subject FROM inputs)
),
tree_nodes AS (SELECT model_id, unnest(nodes, recursive := true) FROM models),
terms AS (SELECT model_id, unnest(feature_names) AS feature, unnest(weights) AS weight FROM models),
visits AS (
  SELECT model_id, subject, tree_no, node_no FROM pairs JOIN tree_nodes USING (model_id)
  WHERE node_no = 0
  UNION ALL
  SELECT model_id, subject, tree_no,
         CASE WHEN coalesce(feature_value, 0) < threshold THEN yes_node ELSE no_node END
  FROM visits
  JOIN tree_nodes USING (model_id, tree_no, node_no)
  LEFT JOIN inputs USING (subject, feature)
  WHERE leaf_value IS NULL
),
summands AS (
  SELECT model_id, subject, intercept AS summand FROM pairs JOIN models USING (model_id)
  UNION ALL
  SELECT model_id, subject, weight * feature_value FROM inputs JOIN terms USING (feature)
  UNION ALL
  SELECT model_id, subject, leaf_value
  FROM visits JOIN tree_nodes USING (model_id, tree_no, node_no)
)
SELECT model_id, subject, 1 / (1 + exp(least(700, -sum(summand ORDER BY summand)))) AS probability
FROM summands GROUP BY model_id, subject
