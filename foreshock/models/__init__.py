"""Host load models. Each model is a table, fitted with a grouped aggregation and applied with a join."""
