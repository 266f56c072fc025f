"""Intermediate tables in the cluster's shared folder."""

from cairn.sources import staged

__all__ = ["staged"]
