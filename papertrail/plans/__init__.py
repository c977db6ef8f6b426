"""Jobs over a folder of input tables.

Every public function here takes ``(spark, tables_dir)`` and returns the
report as a DataFrame; the jobs that also write datasets take an output folder.
"""
