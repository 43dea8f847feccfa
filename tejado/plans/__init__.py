"""End-to-end jobs. Each public job takes ``(spark, table_dir)``: the folder that
holds the stored tables as ``<name>.parquet``. Jobs that save files write them
under the session's shared work folder (see :mod:`tejado.session`)."""
