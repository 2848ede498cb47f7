"""Column expressions used across the operators (all JVM-side except the
entity decoder in :mod:`webstrata.functions.html`)."""
