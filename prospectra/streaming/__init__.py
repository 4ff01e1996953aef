"""Incremental jobs built on Structured Streaming.

Each job processes the files available in its input table, stops, and returns its stored result. Rerunning it with
the same ``out_dir`` resumes from the checkpoint. Arbitrarily late rows must still be included, so no job uses a
watermark. Where the final result can be expressed in SQL, ``sql/<job>.sql`` holds the equivalent DuckDB query.
"""
