"""Reading inputs and storing tables, documents and models."""
