"""Column expressions shared by the operators: text, keywords, time buckets and vectors."""
