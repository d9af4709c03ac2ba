"""DataFrame -> DataFrame operators. Column names are keyword arguments that
default to the purchase-line schema, so the operators work on other tables."""
