-- The last value of each name in each distinct request; null where it is not acceptable.
WITH objects AS (
  SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body -> '$.features' END AS features
  FROM scoring_requests
),
members AS (
  SELECT request_id, member.key AS feature, member.type, trim(member.value ->> '$') AS text
  FROM objects, json_each(features) AS member
  WHERE json_type(features) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
)
SELECT request_id, feature,
       CASE WHEN type = 'BOOLEAN' THEN (text = 'true')::DOUBLE
            WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
       END AS feature_value
FROM members
