"""Streaming jobs run to completion over a table folder, returning their output.

Each function starts the streaming job with an ``availableNow`` trigger (all
data present now, then stop), keeps its state in a fresh folder under the shared
checkpoint area, and reads the result back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gravewise.session import scratch_path
from gravewise.sources.tables import Tables, read_table

QUEUE_SCHEMA = "media_id long, job_id string, job_priority string, priority_rank int"
