"""Files that executors open by themselves: folders all can reach, HDFS or object stores."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs


def store_of(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the file's name there."""
    if path.startswith("file:") or "://" not in path:
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def open_stored(path: str) -> pa.NativeFile:
    """Open a stored file for reading at any offset."""
    store, name = store_of(path)
    return store.open_input_file(name)


def write_stored(path: str, body: bytes) -> None:
    """Write a whole file. It appears under its name only when it is complete,
    so a task that is run again, or twice at once, leaves one good file."""
    store, name = store_of(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    partial = f"{name}.{uuid.uuid4().hex}.partial"
    with store.open_output_stream(partial) as out:
        out.write(body)
    store.move(partial, name)


def rename_stored(path: str, name: str) -> None:
    """Give a file another name in its folder; done already is done."""
    store, old = store_of(path)
    new = f"{old.rpartition('/')[0]}/{name}"
    if store.get_file_info(old).type != pyarrow.fs.FileType.NotFound:
        store.move(old, new)
