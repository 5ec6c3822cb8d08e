"""Ad hoc queries over a folder of input tables or a lakehouse.

Every query is a function ``(spark, source) -> DataFrame`` and treats its source as read-only. Queries
that write tables use a temporary lakehouse scoped to the application's lifetime. To persist the
tables, run the jobs in ``tiffin.plans.pipeline`` instead.
"""
