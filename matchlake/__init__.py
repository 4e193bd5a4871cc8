"""matchlake: football match data pipelines and analytics on Apache Spark.

The library turns nested match records, as a public match-data REST API delivers
them, into bronze, silver and gold tables, and answers analytical questions over
them (standings, scorers, attendance, ratings, live ticker state).  Every
operator is a DataFrame -> DataFrame function; the caller owns the session.
"""

__all__ = ["schema"]
