"""logtide: multi-tenant nginx access-log analytics on Spark.

Collects log lines from files, topics, HTTP pushes and socket captures, routes
them to tenants, validates and parses them into partitioned tables, and computes
live 15-second windows and historical page-view, visitor and latency reports.
"""
