"""Property-tax analytics on Spark: from landed CSV extracts to bills, rankings and map layers."""

from millage.config import DEFAULT_RUN, RunConfig
from millage.session import build_session

__all__ = ["DEFAULT_RUN", "RunConfig", "build_session"]
