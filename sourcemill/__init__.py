"""sourcemill: supplier-directory data work on Spark.

Turns saved business-directory pages into staging tables, keeps a capability
vocabulary, runs supplier search and buyer-demand reports, and compares
extraction models on yield, cost and disagreement. Every job is a Spark
DataFrame plan over whole tables.
"""

__all__ = ["session"]
