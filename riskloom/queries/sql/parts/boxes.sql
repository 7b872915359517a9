-- Needs: observed (box_name, x). Gives the box statistics of each box_name.
WITH boxes AS (
  SELECT box_name, count(x) AS value_count, quantile_cont(x, 0.25) AS q1,
         quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3,
         q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
  FROM observed GROUP BY box_name
)
SELECT box_name, value_count, q1, median_value, q3, low_fence, high_fence,
       least(min(x) FILTER (x >= low_fence), q1) AS low_whisker,
       greatest(max(x) FILTER (x <= high_fence), q3) AS high_whisker,
       count(*) FILTER (x < low_fence OR x > high_fence) AS outlier_rows
FROM observed JOIN boxes USING (box_name)
GROUP BY box_name, value_count, q1, median_value, q3, low_fence, high_fence
