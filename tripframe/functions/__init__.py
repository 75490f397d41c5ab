"""Column expressions shared by the operators."""

from tripframe.functions import geo, parsing, temporal

__all__ = ["geo", "parsing", "temporal"]
