"""DataFrame-to-DataFrame operators: degrees, adjacency, propagation, matrices, k-means, PageRank."""
