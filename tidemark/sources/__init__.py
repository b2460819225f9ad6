"""Sources: the keyed event tables, text and CSV files, and streams over them."""

from tidemark.sources.tables import SCHEMAS, read_table, stream_table
from tidemark.sources.text import (from_rows, read_csv, read_kafka, read_lines, sequence,
                                   stream_lines)

__all__ = ["SCHEMAS", "read_table", "stream_table", "read_lines", "stream_lines",
           "read_csv", "read_kafka", "sequence", "from_rows"]
