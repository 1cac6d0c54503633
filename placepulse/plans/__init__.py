"""End-to-end jobs and named queries over a folder of Parquet tables.

Every query function takes ``(spark, root)``, where ``root`` is a folder
holding the place tables (``place_releases.parquet``,
``labelled_pairs.parquet``, ...), and returns a DataFrame. The modules group
the queries by the table they start from:

* ``releases``  - map releases: scans, diffs, labels, per-row features,
  city snapshots and truth sets.
* ``labels``    - hand-labelled tables: decoding, features, fitted columns,
  feature matrices and their profiles.
* ``spatial``   - geometry, geocoding and visitor activity near places.
* ``scores``    - stored out-of-fold scores: metrics and segment reports.
* ``training``  - models, cross-validation, the experiment suite and the
  feature-selection study.
"""
