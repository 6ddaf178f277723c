"""PySpark pipeline that loads health insurance claim files into a lakehouse, a warehouse and reports."""

__version__ = "0.2.0"
