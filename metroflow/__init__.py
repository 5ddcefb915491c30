"""metroflow: Spark jobs for city trip, subway turnstile and ride-message data.

Sub-packages:

* ``functions`` - column expressions (keys, casts, labels, time helpers, JSON codecs)
* ``operators`` - reusable DataFrame operators (dedupe, lookups, checks, increments)
* ``sources``   - readers and writers for Parquet, CSV, tables and SQL databases
* ``plans``     - the models and reports, plus jobs of ``(spark, data_dir)``
* ``streaming`` - Structured Streaming jobs over ride topics
"""

__version__ = "0.1.0"
