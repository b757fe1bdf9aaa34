"""DataFrame -> DataFrame operators: graph building, indexes, ranking,
recommendations, ego graphs and counts."""
