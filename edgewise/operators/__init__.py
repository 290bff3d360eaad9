"""Graph algorithms that take graphs and DataFrames and return DataFrames."""
