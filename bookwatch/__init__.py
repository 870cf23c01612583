"""Market analytics on Spark for marketplaces that are observed as full listing snapshots."""

__version__ = "0.1.0"
