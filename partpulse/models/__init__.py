"""Fitted models: cost pass-through, stock-out risk, conversion and contact volume."""
