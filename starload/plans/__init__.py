"""The retail star schema: table definitions, transformations and the refresh pipeline."""
