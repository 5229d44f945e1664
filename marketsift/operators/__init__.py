"""General-purpose DataFrame operators, designed to tolerate skew where one key has a third of all rows."""
