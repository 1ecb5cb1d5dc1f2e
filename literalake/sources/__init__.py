"""Table contracts and lake I/O: CSV landing, Parquet layers, snapshots and exports."""

from literalake.sources.contracts import TableContract
from literalake.sources.lake import (
    append_snapshot,
    apply_retention,
    export_parquet,
    export_sorted_csv,
    extract_range,
    read_contract_csv,
    read_layer,
    rebuild_table,
    replace_daily_snapshot,
    stamp_lineage,
    validate_run_id,
    write_clustered,
    write_dimension,
    write_partitioned,
)

__all__ = [
    "TableContract",
    "append_snapshot",
    "apply_retention",
    "export_parquet",
    "export_sorted_csv",
    "extract_range",
    "read_contract_csv",
    "read_layer",
    "rebuild_table",
    "replace_daily_snapshot",
    "stamp_lineage",
    "validate_run_id",
    "write_clustered",
    "write_dimension",
    "write_partitioned",
]
