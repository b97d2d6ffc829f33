"""Column-level rules (``Column -> Column``), all built from Spark built-ins."""
