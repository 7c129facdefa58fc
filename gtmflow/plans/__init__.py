"""Compositions of the jobs: the model graph, refreshes, published views and named queries."""
