"""Spark jobs for the sales warehouse of a digital music store.

The package loads delivered CSV lines into typed staging tables, builds a
star schema (four dimensions and an invoice-line fact), and answers the
dashboard and analysis questions the store asks of its sales, all as
DataFrame plans that Spark optimises and distributes.
"""

__version__ = "0.1.0"
