"""Built-in reports. Each takes a SparkSession and a warehouse or its path, and returns a DataFrame.

Unless documented otherwise, a report covers all snapshots, includes duplicate rows, joins facts only to current
dimension versions, and keeps rows without a label as a null group.
"""
