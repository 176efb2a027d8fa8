"""Binary files in shared storage, opened from Spark tasks."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import dataset, fs


def _locate(url: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(url if "://" in url or url.startswith("file:") else f"file://{url}")


def create(url: str) -> pa.NativeFile:
    """Open a new file for writing, with its folder."""
    store, path = _locate(url)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path)


def open_stream(url: str) -> pa.NativeFile:
    """Open a file for reading from the start."""
    store, path = _locate(url)
    return store.open_input_stream(path)


def open_file(url: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    store, path = _locate(url)
    return store.open_input_file(path)


def read_table(folder: str, **part: int) -> pa.Table:
    """The rows of one part of a Parquet table that Spark wrote partitioned by the column named."""
    store, path = _locate(folder)
    (name, value), = part.items()
    stored = dataset.dataset(path, filesystem=store, partitioning="hive")
    return stored.to_table(filter=dataset.field(name) == value)
