"""Dashboard aggregates and extracts of the fact table.

Strings are compared exactly, nulls form their own group and rows are not deduplicated. To group
spelling variants together, pass the standardized model instead of the fact table.
"""
