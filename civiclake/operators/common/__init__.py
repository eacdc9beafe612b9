"""Domain-agnostic operators for data skew, ordering, graphs and similarity."""
