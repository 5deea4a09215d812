"""Reports on tags, users and posts, and the marts and extracts that dashboards read.

The report functions take DataFrames with the star schema's column names. ``questions`` has one row
per question, ``answers`` is the answer fact table, and tagged questions have one row per question
and tag. Each ``queries`` module runs the reports against a source folder or a warehouse.
"""
