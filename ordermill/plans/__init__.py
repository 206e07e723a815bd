"""Jobs: business reports, warehouse marts, cleaning, quality and side-feed analytics.

Every public job takes ``(spark, source, **parameters)`` where ``source`` is a
folder of raw tables or a :class:`ordermill.tables.Tables`, and returns a lazy
DataFrame.
"""
