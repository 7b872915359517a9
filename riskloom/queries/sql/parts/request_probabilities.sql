-- Needs: models. Gives the probability of each valid request.
WITH inputs AS (
  SELECT request_id AS subject, feature, feature_value
  FROM ({{parts/valid_requests}}) LEFT JOIN ({{parts/request_values}}) USING (request_id)
)
SELECT subject AS request_id, probability FROM ({{parts/probabilities}})
