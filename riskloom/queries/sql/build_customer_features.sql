WITH customers AS ({{customer_rfm}}) FROM ({{parts/encoded}})
