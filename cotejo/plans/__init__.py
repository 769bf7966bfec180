"""Report definitions, one module per subject area.

Each module starts with the transformations that build its reports from a delivery or DataFrames.
It ends with the entry points, which take a SparkSession and the folder containing the input tables.
"""
