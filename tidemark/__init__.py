"""tidemark: keep analytic copies of operational tables in step, on Spark.

The package declares time-window sync pipelines that backfill a table's
history and then load each newly closed window exactly once, applies keyed
upserts, rolling reloads and change logs for mutable sources, streams
appends with Structured Streaming, and reports on the synced data.
"""

from tidemark.session import configure, new_workspace

__all__ = ["configure", "new_workspace"]
