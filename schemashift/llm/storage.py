"""Intermediate tables kept in the folder that all executors share."""

from schemashift.session import written

__all__ = ["written"]
