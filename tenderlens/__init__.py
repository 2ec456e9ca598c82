"""tenderlens: procurement analytics as composable Spark DataFrame jobs.

Raw tender records (nested bids with results and vendor quotes) and captured
portal pages go in; cleaned rows, anomaly flags and competition reports come out.
"""

__version__ = "0.1.0"
