"""tallyroll: royalty accounting for a record label, written as Spark DataFrame jobs.

Distributor sales exports and expense sheets are read into one staged schema, matched to a
catalog of releases, editions, tracks and bundles, reviewed, netted of order fees, posted to
ledgers, shared out to artists and settled into period statements with balances carried
forward.  Every step is a DataFrame function, so Catalyst plans each job as a whole.

Subpackages:
  functions  column expressions: exact money rounding, name cleaning, SKU keys, date parsing
  sources    explicit feed schemas, readers and the per-distributor normalisers
  operators  the accounting operators: master data, matching, review queues, fees, posting,
             allocation, statements, reports, documents and corrections
  plans      whole jobs over a folder of feeds, the tables they write, and their entry points
  streaming  the sales inbox as a Structured Streaming job
"""

__version__ = "0.1.0"
