"""Small file-system helpers for folder-level bookkeeping (never row data).

Paths may be local paths, ``file:`` URIs or any URI scheme pyarrow's file
systems understand (``s3://``, ``hdfs://``, ...).
"""

from __future__ import annotations

from pyarrow import fs as pafs


def resolve(path: str):
    """(filesystem, path inside it) for a local path or URI."""
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return pafs.LocalFileSystem(), path


def exists(path: str) -> bool:
    fs, p = resolve(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def child_dirs(path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    fs, p = resolve(path)
    if fs.get_file_info(p).type == pafs.FileType.NotFound:
        return []
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    return [i.base_name for i in infos if i.type == pafs.FileType.Directory]


def child_files(path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty if it does not exist)."""
    fs, p = resolve(path)
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False, allow_not_found=True))
    return [i.base_name for i in infos if i.type == pafs.FileType.File]


def child_file_times(path: str) -> dict[str, float]:
    """Names of the files directly under ``path``, with the time of their last change in seconds."""
    fs, p = resolve(path)
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False, allow_not_found=True))
    return {i.base_name: i.mtime_ns / 1e9 for i in infos if i.type == pafs.FileType.File}


#: Files and folders that this run has made; no others are ever removed.
_made: set[str] = set()


def claim(path: str) -> None:
    """Note that this run makes the file or folder at ``path``, a name that no one else uses."""
    _made.add(path)


def is_own(path: str) -> bool:
    """Whether this run made ``path`` or a folder above it."""
    while path:
        if path in _made:
            return True
        path = path.rpartition("/")[0]
    return False


def delete_dir(path: str) -> None:
    """Delete a folder that this run made."""
    if not is_own(path):
        raise PermissionError(f"not made by this run: {path}")
    fs, p = resolve(path)
    if fs.get_file_info(p).type != pafs.FileType.NotFound:
        fs.delete_dir(p)


def delete_file(path: str) -> None:
    """Delete a file that this run made."""
    if not is_own(path):
        raise PermissionError(f"not made by this run: {path}")
    fs, p = resolve(path)
    if fs.get_file_info(p).type != pafs.FileType.NotFound:
        fs.delete_file(p)


def folder_size(path: str) -> tuple[int, int]:
    """Total bytes and number of the data files in a folder."""
    fs, p = resolve(path)
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=True))
    files = [i for i in infos if i.type == pafs.FileType.File and not i.base_name.startswith(("_", "."))]
    return sum(i.size for i in files), len(files)


def make_dir(path: str) -> None:
    fs, p = resolve(path)
    fs.create_dir(p, recursive=True)


def rename(src: str, dst: str) -> None:
    """Rename a folder (atomic on local and HDFS file systems)."""
    fs, s = resolve(src)
    _, d = resolve(dst)
    fs.move(s, d)


def write_text(path: str, text: str) -> None:
    """Write a small text file."""
    fs, p = resolve(path)
    with fs.open_output_stream(p) as file:
        file.write(text.encode("utf-8"))


def read_text(path: str) -> str:
    fs, p = resolve(path)
    with fs.open_input_stream(p) as file:
        return file.read().decode("utf-8")
