SELECT bin_no, pow(10, bin_low) AS bin_low, pow(10, bin_high) AS bin_high, row_count
FROM ({{parts/histograms}}) WHERE series_name = 'log_value'
