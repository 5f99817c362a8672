"""Statistics derived from the cleaned flows.

Each comes as a function of DataFrames, and as a job that applies it to a folder of input tables.
"""
