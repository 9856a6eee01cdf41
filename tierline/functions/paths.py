"""Storage path helpers for file audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_path(path: Column) -> Column:
    """Write a leading ``file:///`` as ``file:/``; both name the same local file."""
    return F.when(path.startswith("file:///"), F.concat(F.lit("file:/"), F.substring(path, 9, 1 << 30))).otherwise(path)


def data_file_predicate(path: Column) -> Column:
    """True for table data files: ``part-*.parquet`` with no hidden folder on the way.

    Folders starting with ``_`` or ``.`` hold commit markers, checksums and
    ``_temporary`` leftovers, so nothing below them is a data file.
    """
    segments = F.split(F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:/+", ""), "/")
    last = F.element_at(segments, -1)
    folders = F.slice(segments, 1, F.size(segments) - 1)
    hidden_folder = F.exists(folders, lambda s: s.startswith("_") | s.startswith("."))
    return last.startswith("part-") & last.endswith(".parquet") & ~hidden_folder


def table_of_path(path: Column, database_folder: str = "retail.db") -> Column:
    """The folder segment right after the database folder."""
    return F.regexp_extract(path, "/" + database_folder.replace(".", r"\.") + r"/([^/]+)/", 1)
