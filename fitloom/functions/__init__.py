"""Column expressions. They run no job of their own and fit into any select or aggregation."""
