"""The reader and cleaning steps shared by the reports, exposed as standalone queries."""
