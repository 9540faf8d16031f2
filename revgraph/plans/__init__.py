"""Whole jobs over a folder of landed tables.

Every public function here takes ``(spark, tables_dir, ...)`` and returns a
DataFrame; parameters have the defaults a data team runs with.  Jobs that
write files take the output location as an explicit argument.
"""
