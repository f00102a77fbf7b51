"""riskloom: a Spark-native feature engine for credit-default modelling.

It turns an applicant table and its one-to-many history tables (bureau
loans, monthly bureau statuses, earlier applications, point-of-sale and
card balances, instalment payments) into a model-ready feature matrix,
exports it as sparse text for an external learner and pairs the learner's
predictions back with applicant ids.

Sub-packages:

* ``sources``   -- table readers with declared schemas, missing-token
  handling, and the text/CSV sinks.
* ``functions`` -- column expressions (guarded ratios, flags, number
  formatting, safe names).
* ``operators`` -- reusable DataFrame operators (deduplication, encoders,
  rollups, ordered gaps, star joins, distributed row numbers, keyed merges).
* ``plans``     -- the credit-risk jobs composed from the operators.
* ``streaming`` -- Structured Streaming versions of the per-applicant
  profiles and of the monthly-status deduplication.
"""

__version__ = "0.1.0"
