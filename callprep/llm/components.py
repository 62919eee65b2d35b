"""Connected components, under the name that the corpus operators use."""

from ..operators.components import components

__all__ = ["components"]
