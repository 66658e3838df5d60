"""Sources and sinks: input source sets, CSV extracts, published tables."""

from silverline.sources.raw import INPUT_TABLES, SourceSet, read_csv_extract
from silverline.sources.tables import TableStore

__all__ = ["INPUT_TABLES", "SourceSet", "TableStore", "read_csv_extract"]
