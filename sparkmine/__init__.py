"""sparkmine: distributed data mining on Spark DataFrames.

Frequent itemsets and association rules, mutual-friend suggestions, k-means,
linear soft-margin SVMs, densest-subgraph peeling, PageRank (exact and Monte
Carlo), latent-factor rating models and bipartite SimRank.  Every operator
takes and returns DataFrames and keeps its core work on the cluster; only
model-sized state (centroids, SVM weights, scalars) reaches the driver.

Layout:
    sources/    readers that validate and quarantine the raw tables, and text sinks
    functions/  column expressions shared by the operators (vectors, tokens, draws)
    operators/  the mining operators, one module per family
    plans/      whole jobs over a folder of tables, as a data team would schedule them
    streaming/  Structured Streaming jobs that maintain running tables
"""

__version__ = "0.1.0"
