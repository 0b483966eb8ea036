"""wattlens: weekly electricity-tariff monitoring as Spark DataFrame jobs.

The library reads captured regulator offer listings, offer details and supplier web
pages, extracts energy and power prices from them, reconciles the two sources per
supplier and week, estimates household bills and keeps a weekly history with
week-on-week comparisons.  Every job is a DataFrame-to-DataFrame function; the
``wattlens.jobs`` module wires them to the stored input tables.
"""

__all__ = ["PRICE"]

from wattlens.functions.numbers import PRICE
