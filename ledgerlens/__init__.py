"""ledgerlens: operational analytics on Spark DataFrames.

Payments interchange audits and compliance alerts, contact-centre performance
and pilot measurement, product-adoption marts, experiment statistics,
conversation text analysis and data-quality checks, built from composable
``DataFrame -> DataFrame`` functions on Spark SQL, MLlib and Structured
Streaming.
"""

from datetime import date

AS_OF = date(2024, 6, 30)
"""Default reference date for "as of" reports (the last day of the data)."""

__all__ = ["AS_OF"]
