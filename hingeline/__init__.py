"""Support-vector-machine workflows on Spark DataFrames.

The package turns landed, labelled feature vectors into trained linear and
kernel classifiers and scores new rows with them.  Every data-sized step runs
as a Spark job: ingest and validation, label fixes, train/test splits,
feature maps, kernel features, subgradient and dual (SMO) training, scoring
and evaluation.  The driver only ever holds model-sized state.

Sub-packages:

* ``sources``   - declared table schemas, readers and the synthetic shape generators.
* ``functions`` - Column expressions: vector arithmetic, hashing, feature maps, kernels.
* ``operators`` - DataFrame -> DataFrame building blocks (current copies, validation,
  splits, trainers, scoring, metrics, reports).
* ``plans``     - end-to-end jobs over a folder of tables, one per named query.
* ``streaming`` - Structured Streaming versions of ingest, label fixes and scoring.
"""

__version__ = "0.1.0"
