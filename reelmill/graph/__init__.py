"""Algorithms on the actor-movie graph, implemented as joins and aggregations over its edge table."""
