"""Binary files in the folder that the driver and all executors share."""

from __future__ import annotations

import shutil
import tempfile

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def create(path: str) -> pa.NativeFile:
    """A new file to write; its folders are made as needed."""
    system, name = _resolve(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name)


def memory_map(path: str) -> np.ndarray:
    """The bytes of a file, mapped into memory and not read until used.

    A file in a remote store is first copied to a nameless local file, which
    goes when the mapping does.
    """
    system, name = _resolve(path)
    if isinstance(system, fs.LocalFileSystem):
        with open(name, "rb") as source:
            return _mapped(source)
    with tempfile.TemporaryFile() as copy:
        with system.open_input_stream(name) as source:
            shutil.copyfileobj(source, copy, 1 << 22)
        copy.flush()
        return _mapped(copy)


def _mapped(file) -> np.ndarray:
    size = file.seek(0, 2)
    return np.memmap(file, dtype=np.uint8, mode="r") if size else np.zeros(0, np.uint8)
