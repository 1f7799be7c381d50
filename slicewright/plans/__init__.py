"""Spark jobs, organized by domain.

Each module defines fully parameterized functions that take DataFrames or paths, followed by its
*standard queries*: functions of ``(spark, tables)`` that run those jobs with the fleet's default
settings on the tables in the ``tables`` folder. Any files they write go to a new scratch folder.
"""
