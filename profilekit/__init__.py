"""profilekit: Spark jobs for streams and tables of user profiles.

The library parses nested JSON profile messages, flattens and pseudonymises
them, keeps them in an append-only analytics table and a keyed curated table,
reports demographic aggregates, and runs privacy jobs (access, rectification,
erasure, retention, consent, minimisation, encryption, audit) on top.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark SQL expressions, so the same transforms run in batch
and under Structured Streaming and are planned by Catalyst.
"""

__version__ = "0.1.0"
