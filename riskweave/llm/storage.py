"""Direct access from a task to files in storage that all executors share."""

import re
from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system for a path as Hadoop spells it, and the path within that file system."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))
