"""Column-level cleansing rules; see :mod:`starforge.functions.cleanse`."""
