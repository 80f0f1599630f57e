"""Readers for paginated JSON feeds, CSV releases and Parquet directories."""
