"""Distributed union-find over the links between documents, lines or vectors."""

from marquee.operators.components import connected_components, forest

__all__ = ["connected_components", "forest"]
