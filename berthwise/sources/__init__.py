"""Sources and sinks: position CSVs, stored Parquet tables, result CSVs, dataset audit."""

from berthwise.sources.audit import audit_datasets
from berthwise.sources.files import (
    dimension_table,
    read_parquet,
    read_positions_csv,
    read_result_csv,
    read_table,
    write_csv,
    write_parquet,
)

__all__ = [
    "audit_datasets",
    "dimension_table",
    "read_parquet",
    "read_positions_csv",
    "read_result_csv",
    "read_table",
    "write_csv",
    "write_parquet",
]
