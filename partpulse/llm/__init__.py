"""Text corpus preprocessing for language model training.

Each module provides one DataFrame operator, and ``queries`` applies them to an input directory.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
