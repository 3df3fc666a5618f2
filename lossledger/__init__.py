"""Load, validate, maintain and analyse scraped lists of equipment losses with Spark.

This module exports everything needed to run a load. Other jobs are in :mod:`lossledger.plans` and
:mod:`lossledger.streaming`. See :mod:`lossledger.schema` for the terminology.
"""

from lossledger.config import read_job, read_tables
from lossledger.plans.loading.load import run_load
from lossledger.plans.loading.tasks import LoadJob, Task, TaskKind
from lossledger.scratch import scratch_scope
from lossledger.session import build_session
from lossledger.sources.store import Store

__all__ = [
    "LoadJob",
    "Store",
    "Task",
    "TaskKind",
    "build_session",
    "read_job",
    "read_tables",
    "run_load",
    "scratch_scope",
]
__version__ = "0.3.0"
