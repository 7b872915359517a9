WITH {{parts/history_clusters}}
SELECT *, risk_rank = 1 AS is_worst FROM ranks
