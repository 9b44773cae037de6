"""leadmill: qualify B2B sales leads at scale with Spark.

The package turns raw lead submissions and the recorded answers of three
outside services (an email verifier, a company-research model and a scoring
model) into stored, scored leads, and from there into CRM contact exports,
dashboard statistics, data-quality reports and campaign schedules.

Layout:

* ``sources``   - declared table schemas, table readers and writers.
* ``functions`` - column expressions: strict JSON decoding, text clean-up,
  replay-safe keys, exact rounding.
* ``operators`` - DataFrame-to-DataFrame steps (intake, verification,
  research, scoring, contacts, reports, integrity rules, campaigns).
* ``plans``     - end-to-end jobs that read a folder of tables and return
  or write their results.
* ``streaming`` - the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
