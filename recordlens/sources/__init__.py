"""Reading inputs: registry column names (``registry_schema``), CSV text held
in a column (``csv_text``) and CSV files (``csv_files``)."""
