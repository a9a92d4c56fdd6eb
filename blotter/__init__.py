"""Incident and census analytics on Spark.

Jobs read raw incident extracts, police stations, a modus-operandi code
dictionary and ZIP-level census tables (all text), parse them once at the
boundary and answer questions about case closure, victims, weapons and
distances to stations, income, and data quality. Everything is expressed with
the DataFrame and SQL APIs, so Catalyst plans it and it runs on any cluster.
"""
