"""DataFrame -> DataFrame operators, declared with the DataFrame API so
Catalyst plans them (pushdown, pruning, partial aggregation, join choice)."""
