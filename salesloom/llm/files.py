"""Binary files that tasks write to and read from shared storage.

A task writes each file under a new name and reports the name only after
closing it.  The caller keeps the reports of successful tasks, so what a
lost or repeated task left behind is never read.
"""

from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

from salesloom.sources.warehouse import checkpoint_root


def new_folder(spark: SparkSession, kind: str) -> str:
    """A new folder's address in the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{kind}-{uuid4().hex}"


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of an address, a URI or a local path."""
    if address.startswith("file:"):
        address = "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


def new_file(folder: str, ending: str):
    """Open a new file for writing; returns its name and the stream."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    name = uuid4().hex + ending
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str):
    system, path = locate(folder)
    return system.open_input_file(f"{path}/{name}")
