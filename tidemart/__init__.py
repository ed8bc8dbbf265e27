"""tidemart: Spark-native table wrangling, star-schema marts and report tables.

The package is organised by what a module does:

* ``tidemart.sources``   -- scans, sinks and table writes (Parquet, delimited text,
  spreadsheet workbooks, landed review-API responses).
* ``tidemart.operators`` -- DataFrame -> DataFrame operators: row order, selection,
  cleaning, joins, summaries, star-schema builders and chart tables.
* ``tidemart.functions`` -- Column -> Column expressions (text, periods, rates,
  number formats, user functions).
* ``tidemart.plans``     -- the jobs built from them: the community-feedback mart and
  its sentiment reports, the game-catalog mart and its value reports, the review
  ingest, the roster lessons and the two learned models.
* ``tidemart.streaming`` -- Structured Streaming versions of the running counts.

Every operator is lazy and returns a DataFrame; nothing is collected to the Spark
driver except schema-sized results (column names, a few counts per partition).
"""

__version__ = "0.1.0"
