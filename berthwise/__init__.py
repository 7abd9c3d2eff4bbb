"""berthwise: port congestion and disruption analytics on Spark.

The package turns raw vessel position reports and stored weather-service
responses into an hourly risk score per port, spreads risk along shipping
routes and keeps alerts and live port state current from streams.

Layout:

* ``functions``  -- Column-level helpers (time parsing, weather and risk formulas).
* ``sources``    -- readers, writers and the dataset audit.
* ``operators``  -- DataFrame -> DataFrame building blocks of the model.
* ``plans``      -- the staged pipeline, its stored tables and named queries.
* ``streaming``  -- Structured Streaming jobs over position, weather and report feeds.
"""

__version__ = "0.1.0"
