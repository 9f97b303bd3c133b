"""dagpress: publish a version-control archive journal as analysis-ready Spark datasets.

The archive is a Merkle DAG of origins, visits, snapshots, releases, revisions,
directories and contents, delivered as per-type message logs.  The library
repairs, masks, deduplicates and pseudonymises those objects, publishes them as
relational ORC tables and as a typed node/edge graph, computes graph statistics
and traversals, cuts sub-datasets, and runs SQL over the result, either as one
batch job or incrementally with Structured Streaming.

Every operator is a DataFrame -> DataFrame function; I/O stays in ``sources``
and ``sinks``; ``plans`` holds the whole jobs, each taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
