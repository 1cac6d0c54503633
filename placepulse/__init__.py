"""placepulse: open-or-closed analytics for map places on Apache Spark.

The package compares successive releases of a map dataset, labels places as
open or closed, derives features from contact details, record age, category
and nearby visitor activity, trains and cross-validates classifiers with
Spark MLlib, finds doubtful labels and reports accuracy by model and segment.

Every public operator is a function from DataFrames to a DataFrame, so jobs
compose with ``DataFrame.transform`` and stay one lazy Catalyst plan until an
action runs.

Sub-packages:

* ``sources``   - scans of place tables and releases, JSON decoding, sinks.
* ``functions`` - column expressions shared by many operators.
* ``operators`` - filters, joins, aggregates, sampling, set operations,
  feature blocks, metrics and models.
* ``plans``     - end-to-end jobs and the named queries over a table folder.
* ``streaming`` - the row-level features applied to a stream of releases.
"""

from placepulse.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
