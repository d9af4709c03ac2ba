"""Jobs built from the operators: the report set, the monthly batch job and
named queries over a folder of tables."""
