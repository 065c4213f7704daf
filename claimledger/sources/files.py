"""Single-file read, write and move operations for use inside Spark tasks.

Tasks can be retried or run speculatively, so every modification here is idempotent.
"""

import hashlib
import os
import posixpath
import uuid

from pyarrow import fs

_PYARROW_SCHEMES = {"s3a": "s3"}


class Folder:
    """Provides access to files by path relative to a fully qualified Spark folder URI."""

    def __init__(self, uri: str):
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            self.system = fs.LocalFileSystem()
            self.root = "/" + rest.strip("/")
        else:
            authority, _, path = rest.removeprefix("//").partition("/")
            scheme = _PYARROW_SCHEMES.get(scheme, scheme)
            self.system, base_path = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
            self.root = posixpath.join(base_path, path)

    def locate(self, path: str) -> str:
        if path.startswith("/") or ".." in path.split("/"):
            raise PermissionError(f"{path!r} points outside {self.root}")
        return posixpath.join(self.root, path)

    def has(self, path: str) -> bool:
        return self.system.get_file_info(self.locate(path)).type != fs.FileType.NotFound

    def entries(self, path: str) -> list[fs.FileInfo]:
        """List the direct children of `path`, the entry itself if it is a file, or nothing if it is missing."""
        entry = self.system.get_file_info(posixpath.normpath(self.locate(path)))
        if entry.is_file:
            return [entry]
        return self.system.get_file_info(
            fs.FileSelector(entry.path, allow_not_found=True)
        )

    def read(self, path: str) -> bytes:
        with self.system.open_input_file(self.locate(path)) as file:
            return file.read()

    def sha256(self, path: str) -> str:
        return hashlib.sha256(self.read(path)).hexdigest()

    def write(
        self, path: str, content: bytes, modified_micros: int | None = None
    ) -> None:
        """Write to a hidden temporary file and rename it, so that watchers never see a partial file."""
        full_path = self._with_parent(path)
        temp_path = posixpath.join(posixpath.dirname(full_path), f".{uuid.uuid4().hex}")
        with self.system.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        if modified_micros is not None and isinstance(self.system, fs.LocalFileSystem):
            os.utime(temp_path, ns=(modified_micros * 1000,) * 2)
        self.system.move(temp_path, full_path)

    def take(self, path: str, source: "Folder", source_path: str) -> None:
        """Move a file from `source` into this folder by renaming it."""
        if not self.system.equals(source.system):
            raise OSError("a file can only be moved within one file system")
        self.system.move(source.locate(source_path), self._with_parent(path))

    def _with_parent(self, path: str) -> str:
        full_path = self.locate(path)
        self.system.create_dir(posixpath.dirname(full_path))
        return full_path


def move(source: Folder, src: str, target: Folder, dst: str) -> str:
    """Move a file without overwriting the destination, and return the outcome."""
    if source.has(src):
        if target.has(dst):
            return "name_taken" if source.has(src) else "moved"
        try:
            target.take(dst, source, src)
        except OSError:
            if source.has(src):
                raise
    # If the source was already gone but the target exists, another attempt of this task moved it.
    return "moved" if target.has(dst) else "missing"


def copy(source: Folder, src: str, target: Folder, dst: str) -> str:
    """Copy a file without overwriting the destination, and return the outcome."""
    if not source.has(src):
        return "missing"
    content = source.read(src)
    if target.has(dst):
        return "copied" if target.read(dst) == content else "name_taken"
    target.write(dst, content)
    return "copied"
