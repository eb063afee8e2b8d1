"""tiffin: restaurant order and feedback analytics on Apache Spark.

The library turns raw order documents, feedback, cart button presses,
registration forms, table bookings and chat messages into the tables and
reports a restaurant's back office reads: a cleaned line table, sales
summaries, weekly insights, item and table rankings, feedback statistics,
open-cart values and intake validation.

Every operator is a function that takes and returns DataFrames, so jobs
compose with ``DataFrame.transform`` and Catalyst plans the whole chain.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
