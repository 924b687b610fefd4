"""Entry points for running every job and report against a directory of tables (see `sources.tables`).

Each query takes a SparkSession and that directory, and returns a DataFrame. All writes go to a temporary
directory that lasts for the application's lifetime, so a query never modifies its input. Queries expressible in
SQL have a reference implementation in `sql/<query>.sql`, which the tests compare them against.
"""
