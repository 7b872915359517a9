WITH transactions AS (FROM raw_transactions) {{parts/numbers}}
