"""DataFrame -> DataFrame operators of the port risk model.

Modules follow the data flow: ``ingest`` (raw reports to clean pings), ``zones``
(port labels), ``weather`` (stored responses to hourly scores), ``dwell`` (gaps
and dwell per ping), ``features`` (port-hour features and anomaly), ``graph``
(route graph and propagation), ``scoring`` (the risk report), ``reporting``
(queries over the report), ``visits`` and ``congestion`` (track and traffic
views), with ``sequences`` and ``sizing`` as shared helpers.
"""
