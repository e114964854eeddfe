"""The rental star schema and the reports, checks and loads built on it."""
