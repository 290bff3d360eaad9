"""Path resolution for pretrained tokenizer files."""

import os
from pathlib import Path

TOKENIZER_DIR = "TOKENIZER_DIR"


def vocabulary_file(filename: str, directory: str | None = None) -> Path:
    """Resolve `filename` in `directory`, which defaults to the `TOKENIZER_DIR` env variable.

    Only the driver reads the file; executors receive its contents.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR}"
        )
    return Path(directory, filename)
