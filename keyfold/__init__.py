"""keyfold: snapshot and change-export analytics for keyed tables on Spark.

Keyed tables (a composite-key single-table design and a simple-key catalog) are
exported either as full snapshots or as incremental change records.  The package
decodes those exports, rebuilds table state at any instant from a change log,
applies bulk writes, splits single-table designs into relational views and
computes reports over snapshots or change records, in batch or as a stream.

Everything is a DataFrame-to-DataFrame function built from Spark SQL built-ins.
"""

__all__ = ["schemas"]
