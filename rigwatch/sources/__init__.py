"""Sources and sinks: brokers, the lake, the catalog, databases and the live stores."""
