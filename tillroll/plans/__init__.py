"""Ready-made jobs: each takes ``(spark, tables_dir)``, reads the shop's tables
from that folder (``<tables_dir>/<table>.parquet``) and returns a DataFrame.

Jobs that write (stores, checkpoints, models, lookup tables) write under the
session's shared folder (see :mod:`tillroll.session`).
"""
