"""Sources and sinks: raw extract reads with column checks, model storage and views."""

from gtmflow.sources.raw import RAW_COLUMNS, UPDATE_COLUMNS, read_source, raw_schema_check, require_columns
from gtmflow.sources.store import ModelStore, publish_view, shared_root, write_model

__all__ = [
    "RAW_COLUMNS",
    "UPDATE_COLUMNS",
    "ModelStore",
    "publish_view",
    "raw_schema_check",
    "read_source",
    "require_columns",
    "shared_root",
    "write_model",
]
