WITH earlier AS (WITH models AS ({{parts/previous_model}}) FROM ({{parts/labelled_probabilities}})),
later AS (WITH models AS ({{parts/latest_model}}) FROM ({{parts/labelled_probabilities}}))
SELECT (earlier.probability > 0.5)::INTEGER AS old_class,
       (later.probability > 0.5)::INTEGER AS new_class,
       count(*) AS customer_count, count(*) FILTER (later.is_high_risk = 1) AS high_risk_count,
       avg(earlier.probability) AS mean_old_probability,
       avg(later.probability) AS mean_new_probability
FROM earlier JOIN later USING (customer_id) GROUP BY old_class, new_class
