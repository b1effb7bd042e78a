"""Metrics over conformed data. Each function takes DataFrames and returns a DataFrame.

``series`` has one row per network and month, and ``bank_rows`` has one row per network, report
month and bank. The flat mart's two tables and the outputs of ``conform.deliveries`` use these
grains.
"""
