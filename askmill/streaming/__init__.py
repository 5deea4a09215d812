"""Streaming jobs that update results as export files arrive between the monthly refreshes.

Exported rows can arrive years late and must not be dropped, so no job sets a watermark. State
therefore grows with the number of posts, but is only a few values per post, stored on disk in RocksDB.
"""
