"""Binary files in the shared work folder, as tasks read and write them."""

from __future__ import annotations

from collections.abc import Callable

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI as Spark writes it, such as ``file:/work`` or ``hdfs://name/work``."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_whole(uri: str, attempt: str, write: Callable) -> int:
    """Write a file under a name of the attempt's own, then give it its final name.

    A task that runs twice thus replaces the file by an equal one, and a task
    that dies leaves no part of it. Returns the file's size.
    """
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(f"{path}.{attempt}") as out:
        write(out)
        size = out.tell()
    store.move(f"{path}.{attempt}", path)
    return size
