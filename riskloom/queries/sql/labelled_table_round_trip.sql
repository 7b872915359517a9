SELECT * FROM labelled_customers
