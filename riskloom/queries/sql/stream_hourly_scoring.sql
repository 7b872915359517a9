WITH models AS ({{parts/latest_model}})
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
       count(*) AS request_count, count(*) - count(probability) AS refused_count,
       count(*) FILTER (probability > 0.5) AS high_risk_count, avg(probability) AS mean_probability
FROM (SELECT DISTINCT request_id, received_at FROM scoring_requests)
LEFT JOIN ({{parts/request_probabilities}}) USING (request_id)
GROUP BY hour_start
