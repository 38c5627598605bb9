"""Reading the input tables and writing outputs and intermediate results."""
