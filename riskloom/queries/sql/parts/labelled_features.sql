-- The labelled customers' features in long form.
FROM labelled_customers
UNPIVOT (feature_value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, is_high_risk))))
