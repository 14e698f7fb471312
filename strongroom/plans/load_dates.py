"""Load dates used by the predefined queries. The underlying jobs accept any dates."""

from datetime import datetime

FIRST_LOAD = datetime(2024, 1, 1)
LAST_LOAD = datetime(2024, 7, 1)
