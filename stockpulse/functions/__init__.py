"""Column expressions: divisions, report periods, stock flags and shared predicates."""
