"""tejado: real-estate listing analytics on Apache Spark.

The package turns stored result pages of a classified-ads site into listing
cards, cleans their text fields, reads and writes listing CSV files, and
summarizes listings per city. Every step is a DataFrame transformation, so the
same code runs on a laptop and on a large cluster.

Layout:
  sources/    readers of the stored tables, CSV export lines and JSON records
  functions/  Column -> Column rules (type, broker, rooms, location, price, HTTP dates)
  operators/  DataFrame -> DataFrame steps (HTML extraction, card rules, page walks,
              city summaries, CSV rendering)
  plans/      end-to-end jobs taking (spark, table_dir)
  streaming/  Structured Streaming versions of the jobs
"""

__all__ = ["schemas"]
