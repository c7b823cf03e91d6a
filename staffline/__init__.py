"""Restaurant staffing planner on Spark.

From sales checks the library estimates dishes and seated guests per hour, turns
them into waiter and cook requirements at a service percentile, and finds the
fewest people on fixed shifts that cover every opening hour. Every step is a
DataFrame -> DataFrame function; restaurants, periods, roles and scenarios are
grouping columns, so one Spark job plans all of them together.
"""

__version__ = "0.1.0"
