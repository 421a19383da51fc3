"""sirenscope: emergency-response analytics on Spark.

Incidents, weather reports, traffic readings and road geometry are joined by
time and road segment to study how weather and traffic affect response time.
Every operator is a DataFrame-in, DataFrame-out function; nothing is
collected to the driver between steps.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
