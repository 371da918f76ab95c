"""Where the test tables are."""

import os


def data_root() -> str:
    """The folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``."""
    return os.environ["TEST_DATA_DIR"]
