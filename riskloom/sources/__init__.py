"""Table readers with declared schemas, and the file sinks."""

from riskloom.sources.schemas import CREDIT_TABLES, HISTORY_TABLES, SCHEMAS
from riskloom.sources.sinks import (finished, input_fingerprint, latest_version, read_latest,
                                    utc_stamp, write_lines, write_parquet_version)
from riskloom.sources.tables import (numeric_columns, read_applications, read_table,
                                     string_columns, table_path)

__all__ = ["finished", "input_fingerprint", "latest_version", "read_latest", "utc_stamp",
           "write_lines", "write_parquet_version", "CREDIT_TABLES", "HISTORY_TABLES", "SCHEMAS", "numeric_columns",
           "read_applications", "read_table", "string_columns", "table_path"]
