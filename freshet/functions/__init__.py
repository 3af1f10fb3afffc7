"""Column expression helpers. All of them are evaluated in the JVM.

Date and array functions take and return ``Column`` objects. Functions with an ``_sql`` suffix
take and return Spark SQL strings instead: they are applied to every column of wide tables, and
building a projection as a SQL string costs one JVM call rather than thousands.
"""
