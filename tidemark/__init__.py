"""Event-time windowing on PySpark: watermarks, late data and exact trailing windows."""

from tidemark.settings import WindowSettings

__all__ = ["WindowSettings"]
