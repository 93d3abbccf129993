"""A plain Spark pipeline that loads sales order lines from landed CSV files into raw tables, clean tables and marts."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
