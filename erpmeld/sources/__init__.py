"""Reading extracts and writing or reading back the data products."""

from erpmeld.sources.extracts import load_extracts, read_csv_extract, read_extract

__all__ = [
    "load_extracts",
    "read_csv_extract",
    "read_extract",
]
