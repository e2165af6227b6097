"""Queries over the project's tables.

Every public function here takes ``(spark, tables_dir)``, reads the tables
it needs from that folder and returns a DataFrame. Where a query's result
can also be stated in plain SQL, a ``.sql`` file of the same name sits next
to the module and serves as an independent check of the Spark plan.
"""
