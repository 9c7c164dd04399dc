"""Reports, data maintenance and analytics for a coaching business, as PySpark jobs."""

from coachlake.session import build_session
from coachlake.sources.database import open_database
from coachlake.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "open_database"]
