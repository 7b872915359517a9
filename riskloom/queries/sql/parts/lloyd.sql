-- Needs: points. Gives the centres that k-means reaches from the three fixed starts.
WITH RECURSIVE steps AS (
  SELECT 0 AS iterations, [[1, -1, -1, -1], [0, 0, 0, 0], [-1, 1, 1, 1]]::DOUBLE[][] AS centres,
         1::DOUBLE AS squared_moves
  UNION ALL
  SELECT iterations + 1, list(moved ORDER BY place), sum(list_distance(moved, centres[place]) ** 2)
  FROM (
    SELECT iterations, centres, place,
           CASE WHEN count(member) = 0 THEN centres[place]
                ELSE [avg(member[1]), avg(member[2]), avg(member[3]), avg(member[4])] END AS moved
    FROM (
      SELECT *,
             CASE WHEN place = list_position(distances, list_min(distances)) THEN point END AS member
      FROM (
        SELECT *, {{parts/distances}} AS distances, unnest([1, 2, 3]) AS place
        FROM (
          SELECT iterations, centres, unnest((SELECT list(point) FROM points)) AS point
          FROM steps WHERE squared_moves > 0.0001 AND iterations < 300
        )
      )
    )
    GROUP BY iterations, centres, place
  )
  GROUP BY iterations
)
SELECT iterations, centres FROM steps ORDER BY iterations DESC LIMIT 1
