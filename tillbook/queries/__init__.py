"""Named queries: each takes a SparkSession and a table folder and returns a DataFrame.

Queries never modify the input folder; see `tillbook.sources.tables` for its contents. Queries that
write data use a separate warehouse, at `location` or in a new folder under `spark.checkpoint.dir`,
and read their results back from it. They therefore also serve as dry runs of the jobs in
`tillbook.jobs`.

The `sql` folder contains equivalent plain SQL, used as an independent reference in tests.
"""
