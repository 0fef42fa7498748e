"""Structured Streaming jobs that update results incrementally as purchase files arrive.

Purchases can arrive months late and must still be counted, so no watermark could safely evict state. The jobs
therefore keep their state in stored tables, where it uses disk instead of executor memory and can be queried.
"""
