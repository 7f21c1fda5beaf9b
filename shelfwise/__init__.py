"""shelfwise: Spark jobs that turn paginated JSON catalog feeds into daily snapshot tables and marts.

The flow is: recorded or live API pages -> JSON Lines batches in a landing zone partitioned by
load date -> parsed and normalized records -> a deduplicated daily snapshot (the ODS) -> status
and year marts, plus quality, history, tag and streaming reports over the same records.
"""

__all__ = ["session"]
