SELECT column_a, column_b, correlation FROM ({{correlation_matrix}}) WHERE abs(correlation) >= 0.5
