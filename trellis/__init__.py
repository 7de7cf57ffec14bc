"""trellis: graph, sparse-matrix and point-cloud analytics on Spark DataFrames.

The library computes out-degree distributions, sparse matrix products, seeded
graph partitions (breadth-first and largest-label propagation), PageRank and
k-means clusters, and reads and writes the edge lists, adjacency lists,
coordinate files and catalog tables they use.  Every operator is a function
from DataFrames to DataFrames built from Spark SQL expressions, so Catalyst
plans it and the work runs on the executors.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
