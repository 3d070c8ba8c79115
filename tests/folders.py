"""Where the test tables are: the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    """One table set under the folder that the environment variable ``TEST_DATA_DIR`` names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
