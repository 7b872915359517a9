-- Needs: points, and fitted (centres). Gives each point's nearest centre.
SELECT customer_id, (list_position(distances, list_min(distances)) - 1)::INTEGER AS cluster_no,
       list_min(distances) AS squared_distance, distances
FROM (
  SELECT customer_id, {{parts/distances}} AS distances
  FROM (SELECT *, (SELECT centres FROM fitted) AS centres FROM points)
)
