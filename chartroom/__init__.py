"""Music-chart, catalog and fan-forum analytics on Apache Spark."""

from chartroom.runtime import build_session
from chartroom.sources.lake import Lake

__all__ = ["Lake", "build_session"]
