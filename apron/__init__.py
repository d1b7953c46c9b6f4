"""Airport ground operations analytics on PySpark.

Flight schedules, gate equipment sessions and routes are loaded into bronze, cleaned into silver
and joined into gold. Quality checks, reports, streams and models are built on the same data.
"""

from apron.settings import DEFAULT_RULES, Limits, Rules
from apron.sources.extracts import Delivery, Sources
from apron.sources.warehouse import Warehouse

__all__ = ["DEFAULT_RULES", "Delivery", "Limits", "Rules", "Sources", "Warehouse"]
