"""starforge: a Spark-native builder for a bronze / silver / gold sales warehouse.

Raw CRM and ERP extracts are parsed into typed bronze tables, cleaned into
silver tables, and modelled into a gold star schema (two dimensions and one
fact).  Data-quality checks inspect every layer.  All transformations are
expressed with the DataFrame API so Catalyst and AQE plan them for the
cluster; no Python runs per row.

Package layout:

* ``functions``  - column-level cleansing rules (trim, decode, repair, parse).
* ``operators``  - reusable DataFrame operators (dedup, validity history,
  surrogate keys, lookup joins, checks, profiles).
* ``sources``    - raw extract parsing and warehouse table storage.
* ``plans``      - the sales warehouse itself: silver, gold, reports, checks
  and the load jobs.
* ``streaming``  - Structured Streaming versions of the loads.
* ``jobs``       - one function per named job, each taking a Spark session and
  the folder holding the input tables.
"""

__version__ = "0.1.0"
