"""Batch jobs that move data from captures to the lake, the warehouse and its rollups."""
