"""Files that tasks read and write themselves, on any store that pyarrow reaches (local, HDFS, S3, GCS)."""

from __future__ import annotations

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(path)


def list_files(path: str, suffix: str) -> list[tuple[str, int]]:
    """Name and size of the files with this suffix in a folder, by name."""
    store, folder = open_store(path)
    found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return sorted((x.base_name, x.size) for x in found if x.is_file and x.base_name.endswith(suffix))
