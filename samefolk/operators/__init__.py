"""General DataFrame operators Spark lacks: similarity joins, graph algorithms and skew handling."""
