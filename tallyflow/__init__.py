"""tallyflow: directional traffic-count analytics on Spark.

The library turns roadside counter exports (monthly ZIP archives of
``;``-separated count and site files) into a stored counts fact table and a
clean site dimension, and answers questions about them: when each counter
was busiest, how busy each site is in the rush hours, the net flow in and out
of each site, the network's running balance, average-day profiles and map
markers. Every analysis is a ``DataFrame -> DataFrame`` function, so Catalyst
plans the whole query and the work runs on the executors.

Subpackages:

* ``sources``   - manifest, archives, delimited member lines, count and site
  parsers, stored tables and named results.
* ``functions`` - column-level helpers: event time and labels, channel keys,
  text cleaning, reprojection to WGS84, severity and labels, row numbering.
* ``operators`` - the analyses themselves.
* ``plans``     - jobs that read a folder of tables and run an analysis end to
  end, the full-refresh ingest and the incremental merges.
* ``streaming`` - Structured Streaming versions of ingest, totals, peaks, flow
  and balance.
"""

__version__ = "0.1.0"
