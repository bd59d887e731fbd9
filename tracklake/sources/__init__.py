"""Readers for landed documents, stored layers and control tables."""

from tracklake.sources.landed import read_landed
from tracklake.sources.layers import layer_exists, read_layer, read_registry, read_run_request_files

__all__ = ["layer_exists", "read_landed", "read_layer", "read_registry", "read_run_request_files"]
