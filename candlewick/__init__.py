"""Candlewick: daily equity bar preparation and screening on Spark.

The package turns landed daily quote files into typed, back-adjusted daily
bars, keeps the trading calendar, the adjustment factors and the security
master current, and screens the whole market for securities whose price and
traded value surged and then broke out in a second wave.

Layout:

- ``functions``: column expressions (text parsing, rounding, symbols).
- ``sources``: table readers, snapshot store, CSV and JDBC connectors.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: end-to-end jobs over a folder of tables, with their writes.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

from candlewick.params import ScreenParams

__all__ = ["ScreenParams"]
