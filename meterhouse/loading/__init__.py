"""Load monthly trip files into raw tables and databases, and maintain those tables."""
