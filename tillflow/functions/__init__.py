"""Column-level building blocks: dates, money, text and seeded draws.

Every function here returns a :class:`pyspark.sql.Column` built from
``pyspark.sql.functions`` so that it stays inside whole-stage code generation.
"""
