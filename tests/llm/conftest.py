"""The shared session and table folders."""

from tests.conftest import sf001, sf0001, spark  # reused as fixtures here

__all__ = ["sf001", "sf0001", "spark"]
