"""siteworks: Spark jobs for the data a booking and content website produces.

The package turns the site's tables (bookings, class seats, form entries,
translation dictionaries, mail logs and web pages) into reports, clean
snapshots and streaming counters.  Every operator takes and returns
DataFrames and runs on executors; nothing is collected to the driver.

Layout
------
``sources``    reading tables with declared schemas, writing versioned outputs
``functions``  Column-level helpers (IP addresses, URLs, text, money, time)
``operators``  DataFrame operators grouped by site area
``streaming``  Structured Streaming counters and keyed state machines
``plans``      multi-step jobs that chain operators over shared inputs
"""

__version__ = "0.1.0"
