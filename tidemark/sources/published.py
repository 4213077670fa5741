"""Several tables published together: readers see all of one version or all of another, never a mix.

Each version is written to a folder of its own. A small pointer file, created last and in one step, names that folder;
readers follow the newest pointer. A writer that stops earlier leaves the previous version as it was. Folders of
earlier versions stay, so that readers that have begun can finish; remove them when none needs them any more.
"""

from __future__ import annotations

import json
import os
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _pointers(root: str) -> tuple[fs.FileSystem, str, list[str]]:
    store, path = fs.FileSystem.from_uri(root)
    folder = f"{path.rstrip('/')}/pointers"
    found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return store, folder, sorted(info.base_name for info in found if info.base_name.endswith(".json"))


def new_version(root: str) -> str:
    """A folder for the tables of the next version below ``root``. Nobody reads it before :func:`switch_to`."""
    return os.path.join(root, "versions", uuid.uuid4().hex)


def switch_to(root: str, version: str) -> None:
    """Let readers of ``root`` see the complete ``version`` from now on."""
    store, folder, known = _pointers(root)
    number = int(known[-1].split(".")[0]) + 1 if known else 0
    store.create_dir(folder, recursive=True)
    # Written under another name first: renaming makes the whole pointer appear at once.
    draft = f"{folder}/{uuid.uuid4().hex}.draft"
    with store.open_output_stream(draft) as file:
        file.write(json.dumps({"version": os.path.basename(version)}).encode())
    store.move(draft, f"{folder}/{number:012}.json")


def current_version(root: str) -> str | None:
    """The folder of the version that readers see, or None before the first one."""
    store, folder, known = _pointers(root)
    if not known:
        return None
    with store.open_input_stream(f"{folder}/{known[-1]}") as file:
        return os.path.join(root, "versions", json.loads(file.read())["version"])


def read_published(spark: SparkSession, root: str, *tables: str) -> list[DataFrame]:
    """The ``tables`` of the current version, all from the same one."""
    version = current_version(root)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {root!r}")
    return [spark.read.parquet(os.path.join(version, table)) for table in tables]
