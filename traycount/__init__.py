"""traycount: school meal programme analytics on Spark.

The library turns regional attendance feeds, meal claims, point-of-sale
records and HR staff rosters into audit results, notices, reimbursement
extracts and user-access snapshots.  Every job is a DataFrame plan built
from Spark's own functions, so the same code runs on one school week or on
years of data across a cluster.

Sub-packages:

* ``sources``   - table readers with declared schemas, delimited-text readers
  and the sinks (CSV, TSV, HTML notices, versioned snapshots).
* ``functions`` - column expressions: lenient dates, school keys, HTML
  escaping, title-to-role rules, site rules.
* ``operators`` - reusable DataFrame operators: first row per key, dense id
  assignment, substring (campus-in-school-name) matching.
* ``plans``     - the business jobs: attendance, audit, notices, sales,
  access sync and their reports.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
