"""End-to-end jobs: each reads the tables below a base folder and composes operators.

Every job function takes (spark, base) plus keyword parameters with documented defaults
and returns a lazy DataFrame; nothing is collected to the driver.
"""
