"""Models learned from the flows: forecasts, classification, imputation, clustering and recommendation.

Training is done with joins and aggregations, and nothing depends on partitioning or on a random state,
so a rerun on any cluster gives the same answer.
"""
