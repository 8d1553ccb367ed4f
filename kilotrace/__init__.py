"""Transport emissions and mobility analytics from travel diaries and GPS traces, on Spark."""

from kilotrace.assumptions import Assumptions
from kilotrace.plans.study import Study
from kilotrace.session import build_session

__all__ = ["Assumptions", "Study", "build_session"]
