"""callsift: call-centre CSV drops into a clean, typed fact table, on Spark.

Layers, from expressions up:

* ``functions``: column expressions (text clean-up, typing, encodings, CSV records).
* ``operators``: DataFrame-to-DataFrame steps (cleaning, parsing, filters, reports).
* ``sources`` / ``sinks``: landed files and tables in, fact table, ledger, CSV, JDBC out.
* ``plans``: whole jobs (loads, merges, exports) and jobs over a folder of tables.
* ``streaming``: the same work as Structured Streaming queries.
"""

__version__ = "0.1.0"
