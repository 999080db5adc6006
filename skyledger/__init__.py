"""skyledger: airline regulatory filings and stock prices as Spark DataFrame jobs.

The package ingests and profiles carrier filing schedules, cleans them in
batch or as files arrive, rolls them up by carrier and quarter, derives
returns and volatility from daily prices, joins everything into one wide
carrier-quarter panel and computes financial, labor, capacity, fuel and
market metrics on top.  Every job is a composition of DataFrame operations
that Catalyst plans and Spark runs in parallel.

Layout:

* ``sources``   readers, writers and input checks
* ``functions`` column-level helpers and code dictionaries
* ``operators`` reusable DataFrame operators (filters, rollups, windows, quality)
* ``plans``     the jobs: cleaning, panel, dashboard metrics, market data
* ``streaming`` Structured Streaming jobs for files that arrive over time
"""

__version__ = "0.1.0"
