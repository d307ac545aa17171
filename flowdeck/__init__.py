"""flowdeck: Spark-native reports over game action logs, web access logs,
plain text files and message-topic landings.

Every job is a DataFrame -> DataFrame function built from Spark SQL
expressions, so Catalyst plans it and executors run it; I/O sits at the
edges in ``flowdeck.sources`` and ``flowdeck.sinks``.
"""

__version__ = "0.1.0"
