"""Writers for stored layers, control tables, exports and the catalog."""

from tracklake.sinks.layers import (
    with_bucket,
    append_layer,
    create_catalog_table,
    create_layer,
    empty_buckets,
    insert_rows,
    overwrite_buckets,
    write_csv,
    write_quarantine,
    write_registry,
    write_run_requests,
)

__all__ = [
    "with_bucket",
    "append_layer",
    "create_catalog_table",
    "create_layer",
    "empty_buckets",
    "insert_rows",
    "overwrite_buckets",
    "write_csv",
    "write_quarantine",
    "write_registry",
    "write_run_requests",
]
