{{customer_rfm}}
