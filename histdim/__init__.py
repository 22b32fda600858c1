"""histdim: change logs to staging partitions to Type 2 dimension history, as Spark jobs.

Entry points:

* ``histdim.plans.jobs``: the loads (``historic_load``, ``dimension_incremental``,
  ``log_to_dimension``, ``log_to_history``, replays and rebuilds);
* ``histdim.operators``: the DataFrame operators they are built from, and the reports;
* ``histdim.streaming.loads``: restartable streaming versions of the loads;
* ``histdim.runs``: one function per named job or report over a folder of account tables.
"""

__version__ = "0.1.0"
