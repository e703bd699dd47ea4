"""spikeweave: single-neuron recording analytics on Spark.

Loads decoded recording sessions incrementally into four stored tables
(subjects, sessions, neurons, trials), builds the subject -> session ->
neuron -> brain-region graph as node and edge tables, and answers
relational, graph, spike-train and stimulus queries with DataFrame plans.

Sub-packages:

- ``sources``: the archive listing, decoded session documents, stored tables.
- ``functions``: column expressions shared by many jobs (rounding, rates).
- ``operators``: ingest transforms, the load guard, ids, integrity checks.
- ``plans``: whole jobs: the incremental load, graph, analytics.
- ``streaming``: Structured Streaming versions of the load and summaries.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions (the Arrow-batched helpers) to Python workers by value,
# so executors need not have the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "schemas", "jobs"]
