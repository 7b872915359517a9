SELECT * RENAME (series_name AS side) FROM ({{parts/histograms}}) WHERE series_name <> 'log_value'
