"""DataFrame -> DataFrame operators: cleaning, fusion, tracks, graph, routing, models."""
