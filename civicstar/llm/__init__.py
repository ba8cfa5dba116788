"""Preparing text corpora for training language models: quality, duplicates,
mixing, sharding, tokens and chat transcripts.

Every operator takes a DataFrame and column names.  Rows are told apart by
their position in the stored table (`rows.with_row_id`), so repeated or null
document ids are harmless.  An input that is not a table of Parquet files is
stored as one first.
"""
