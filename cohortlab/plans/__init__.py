"""Whole jobs over a data folder, each taking (spark, data_dir), with DuckDB SQL stating their results."""
