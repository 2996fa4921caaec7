"""The catalogue jobs, one module per domain.

Every public job takes ``(spark, source)``: ``source`` is the folder holding the
raw export tables, or a :class:`tessitura.Catalog` already built over it, so
jobs compose inside one Spark plan.
"""
