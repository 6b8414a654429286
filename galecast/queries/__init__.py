"""Predefined reports. Each takes `(spark, data_dir)`, where `data_dir` is a store or a folder of Parquet tables.

Reports never modify `data_dir`: those that run a job use a scratch store. Where a result can be expressed in SQL, a
`*_SQL` constant next to the function holds a plain DuckDB reference query, without tiling or bit sets, and the tests
compare the two.
"""
