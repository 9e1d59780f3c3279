"""Ready-to-run plans: every job and report as a function of `(spark, data_dir)`.

`data_dir` is read-only and contains the lake, the landing zone or both. Plans that write output
also take an `output_dir`, with the subdirectories `lake/`, `warehouse/`, `exports/` and
`checkpoints/`. It defaults to a new directory under `spark.checkpoint.dir`.
"""
