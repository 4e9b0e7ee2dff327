"""Locate and read tokenizer files. Each is read once and shipped with the tasks that need it."""

import os
from pathlib import Path

MAX_FILE_BYTES = 64 * 1024 * 1024


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, rejecting files too large to hold in memory on every executor."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()
