"""feedlane: Spark jobs for a wiki change feed.

Saved API responses are turned into JSON messages on a topic; topic messages
are decoded, validated, deduplicated and loaded into a typed target table; the
typed changes feed activity reports.  Every job is a DataFrame transform, so
the same code serves batch backfills and checkpointed streams.
"""

__all__ = ["schema"]
