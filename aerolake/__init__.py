"""aerolake: an airport data lake on Spark.

Snapshots relational and document sources into a dated CSV lake, flattens nested
documents into tables, audits keys and references, answers the operational
reports, and generates consistent synthetic airport data at any scale.
All work is expressed with DataFrame and Spark SQL operations.
"""

__all__ = ["session", "schemas"]
