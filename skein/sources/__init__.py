"""Readers for archived tables and live streams."""

from skein.sources.streams import (kafka_options, line_stream, record_stream,
                                   socket_line_stream)
from skein.sources.tables import read_table

__all__ = ["kafka_options", "line_stream", "read_table", "record_stream",
           "socket_line_stream"]
