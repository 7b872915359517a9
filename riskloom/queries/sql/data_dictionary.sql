WITH listed AS (
  SELECT DISTINCT lower(trim(variable_name, ' ')) AS column_name, meaning, true AS is_listed
  FROM variable_definitions WHERE variable_name IS NOT NULL
)
SELECT column_name, meaning, coalesce(is_listed, false) AS is_listed, data_type, present_rows
FROM listed FULL JOIN ({{column_info}}) USING (column_name)
