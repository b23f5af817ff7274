"""washlane: analytics for a subscription vehicle-wash business on Apache Spark.

Every operator is a plain function from DataFrames to a lazy DataFrame built
from Spark's built-in expressions, so Catalyst can push filters into the
Parquet scans, prune columns and pick join strategies, and the same code runs
on a laptop or a cluster.

Sub-packages:

* ``sources``   - declared table schemas, readers, writers and loaders.
* ``functions`` - column expressions shared by the operators (calendar bounds,
  exact rounding, money and percent labels, text normalisation).
* ``operators`` - the reports and jobs: behaviour, revenue, segmentation,
  visit analytics, data quality, integrity audits and table maintenance.
* ``streaming`` - incremental versions fed by the visit and payment feeds.
* ``plans``     - named jobs that read a folder of tables, fix the reporting
  parameters and call the operators.
"""

__version__ = "0.1.0"
